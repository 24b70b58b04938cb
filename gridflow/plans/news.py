"""Jobs that classify news bulletins and correlate them with grid state."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gridflow.inputs import district_rows, read_input
from gridflow.models import text
from gridflow.models.holdout import MIN_TEXTS, stratified_split, get_train_rows
from gridflow.operators import news
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.session import reliable_checkpoint, ensure_parallelism
from gridflow.sources.tables import Warehouse
from gridflow.stores.news import NEWS_REPORTS, store_classifier_metrics


def news_text_preparation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess stored bulletins into labelled texts for the classifier."""
    return _read_prepared_bulletins(spark, data_dir).select(
        "seq", "text", "category", "severity", "district"
    )


def news_stratified_split(
    spark: SparkSession, data_dir: str, min_items: int = MIN_TEXTS
) -> DataFrame:
    """Split bulletins into training and holdout sets, stratified by category."""
    bulletins = _read_prepared_bulletins(spark, data_dir).select("seq", "category")
    return stratified_split(bulletins, "category", ["seq"], min_items)


def news_tfidf_weights(
    spark: SparkSession, data_dir: str, vocabulary_size: int = text.VOCABULARY_SIZE
) -> DataFrame:
    """Compute each bulletin's TF-IDF weights over the most frequent unigrams and bigrams."""
    bulletins = _read_prepared_bulletins(spark, data_dir).select("seq", "text")
    texts = ensure_parallelism(bulletins)
    return text.TfIdf.fit(texts, bulletins.count(), vocabulary_size).weights(texts)


def news_category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the news classifier and predict categories for the training and holdout sets."""
    dataset = _split_texts(spark, data_dir)
    return text.classify_news(
        dataset, text.fit_classifier(get_train_rows(dataset))
    ).select("seq", "category", "split", "predicted_category", "confidence")


def news_classifier_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the news classifier on the holdout set: accuracy, weighted F1 and class counts."""
    dataset = _split_texts(spark, data_dir)
    return text.compute_class_metrics(
        dataset, text.fit_classifier(get_train_rows(dataset))
    )


def news_risk_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    min_items: int = MIN_TEXTS,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Train the classifier, score each report's risk and join it to its district's latest state.

    Stores the classifier metrics and upserts the reports. Nothing is written if there are fewer
    than ``min_items`` bulletins.
    """
    warehouse = Warehouse(spark, output)
    dataset = _split_texts(spark, data_dir, min_items)
    fit_start = time.monotonic()
    classifier = text.fit_classifier(get_train_rows(dataset))
    fit_end = time.monotonic()
    if classifier is not None:
        metrics = text.compute_class_metrics(dataset, classifier)
        store_classifier_metrics(
            warehouse, metrics, fit_end - fit_start, time.monotonic() - fit_end
        )
        unique_reports = news.deduplicate_reports(
            _read_prepared_bulletins(spark, data_dir)
        )
        scored = news.with_risk_score(
            text.classify_news(unique_reports, classifier), "predicted_category"
        )
        district_reports = read_input(spark, data_dir, "district_reports")
        reports = news.with_latest_state(scored, district_reports, fault_share)
        warehouse.keyed(NEWS_REPORTS).upsert_changed(
            reports.withColumn("original_category", col("category"))
        )
    stored_reports = warehouse.keyed(NEWS_REPORTS).read()
    return stored_reports.drop("description", "text", "received_at", NEWS_REPORTS.stamp)


def news_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each bulletin's risk from its category label and join its district's latest state."""
    bulletins = news.fill_missing_labels(read_input(spark, data_dir, "news_bulletins"))
    scored = news.with_risk_score(
        bulletins.select("seq", "district", "category", "severity")
    )
    return news.with_latest_state(
        scored, read_input(spark, data_dir, "district_reports")
    )


def news_state_at_publication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each bulletin to its district's state as of publication time."""
    return news.with_state_at_publication(
        read_input(spark, data_dir, "news_bulletins"),
        district_rows(spark, data_dir),
    )


def recent_news_feed(
    spark: SparkSession, data_dir: str, length: int = news.FEED_LENGTH
) -> DataFrame:
    """List the latest distinct news reports as one-line summaries with their risk scores."""
    return news.build_news_feed(
        _read_prepared_bulletins(spark, data_dir), length
    ).select("position", "seq", "district", "category", "risk_score", "summary")


def news_word_cloud(
    spark: SparkSession, data_dir: str, words: int = news.WORD_CLOUD_SIZE
) -> DataFrame:
    """Return the most frequent words in each news category for the word cloud."""
    return news.get_top_words(
        ensure_parallelism(read_input(spark, data_dir, "news_bulletins")), words
    )


def inspection_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find inspection candidates: low voltage following news of failures, outages or overloads."""
    bulletins = read_input(spark, data_dir, "news_bulletins")
    return news.find_low_voltage_after_outage_news(
        district_rows(spark, data_dir), bulletins
    )


def _read_prepared_bulletins(spark: SparkSession, data_dir: str) -> DataFrame:
    return news.prepare_bulletins(read_input(spark, data_dir, "news_bulletins"))


def _split_texts(
    spark: SparkSession, data_dir: str, min_items: int = MIN_TEXTS
) -> DataFrame:
    """Assign splits by ID, then join the texts back to keep them out of the split's sort."""
    split_assignments = news_stratified_split(spark, data_dir, min_items).select(
        "seq", "split"
    )
    texts = _read_prepared_bulletins(spark, data_dir).select("seq", "category", "text")
    return ensure_parallelism(reliable_checkpoint(texts.join(split_assignments, "seq")))
