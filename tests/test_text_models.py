import math
from pathlib import Path

import pytest

from gridflow.models import text
from gridflow.models.holdout import stratified_split
from gridflow.operators import news
from gridflow.plans import news as jobs
from gridflow.stores.news import CLASSIFIER_METRICS, NEWS_REPORTS
from tests.builders import (
    make_bulletin,
    make_input_df,
    collect_records,
    values,
    write_tables,
)
from tests.compare import assert_same_rows, physical_plan, query


def make_prepared_news(spark, **class_sizes):
    rows = [
        make_bulletin(title=name, category=name)
        for name, size in class_sizes.items()
        for _ in range(size)
    ]
    return news.prepare_bulletins(make_input_df(spark, "news_bulletins", rows))


@pytest.fixture(scope="module")
def classified(spark, small_data):
    return jobs.news_category_classifier(spark, small_data).toArrow()


def test_stratified_split_preserves_class_proportions_regardless_of_partitioning(
    spark, many_partitions
):
    small_classes = {f"pair {number}": 2 for number in range(40)}
    bulletins_df = make_prepared_news(
        spark, large=200, medium=41, **small_classes
    ).select("seq", "category")

    split_df = stratified_split(bulletins_df, "category", ["seq"])

    split_pdf = split_df.toPandas()
    deviation = (split_pdf.split == "test") - 0.25
    assert abs(deviation.sum()) < 1
    assert (deviation.groupby(split_pdf.category).sum().abs() < 1).all()
    repartitioned_split_df = stratified_split(
        bulletins_df.repartition(3), "category", ["seq"]
    )
    assert_same_rows(split_df.toArrow(), repartitioned_split_df.toArrow())


def test_singleton_class_disables_stratification(spark):
    split_df = stratified_split(
        make_prepared_news(spark, usual=19, lone=1), "category", ["seq"]
    )

    counts_df = split_df.groupBy("stratified", "split").count()
    assert values(counts_df, *counts_df.columns) == [
        (False, "test", 6),
        (False, "train", 14),
    ]


@pytest.mark.parametrize("sizes", [{"a": 5, "b": 4}, {"a": 50}])
def test_split_is_empty_with_too_few_samples_or_classes(spark, sizes):
    assert (
        stratified_split(
            make_prepared_news(spark, **sizes), "category", ["seq"]
        ).count()
        == 0
    )


def test_classifier_handles_many_categories_and_scores_without_python_udfs(spark):
    rows = [make_bulletin(category=f"stray {number}") for number in range(1_001)]
    rows += [
        make_bulletin(title="Panne", description=None, category="incident")
        for _ in range(30)
    ]
    bulletins_df = news.prepare_bulletins(make_input_df(spark, "news_bulletins", rows))

    scored_df = text.classify_news(
        bulletins_df.where("title = 'Panne'"), text.fit_classifier(bulletins_df)
    )

    assert set(values(scored_df, "predicted_category")) == {("incident",)}
    assert "Python" not in physical_plan(scored_df)


def test_vocabulary_is_truncated_by_frequency_then_code_point(spark):
    rows = [
        make_bulletin(title="zz zz aa", description=None),
        make_bulletin(title="ZZ bb", description=""),
    ]
    bulletins_df = news.prepare_bulletins(make_input_df(spark, "news_bulletins", rows))

    tfidf = text.TfIdf.fit(bulletins_df, item_count=2, size=2)

    idf = math.log(3 / 2) + 1
    assert values(
        tfidf.weights(bulletins_df), "term", "term_count", "document_count", "weight"
    ) == [
        ("aa", 1, 1, pytest.approx(idf / math.hypot(2, idf))),
        ("zz", 1, 2, 1.0),
        ("zz", 2, 2, pytest.approx(2 / math.hypot(2, idf))),
    ]


def test_classifier_handles_empty_vocabulary_and_single_class(spark):
    rows = [
        make_bulletin(title="…", description="!", category=c)
        for c in ("a", "a", "a", "b")
    ]
    bulletins_df = news.prepare_bulletins(make_input_df(spark, "news_bulletins", rows))

    prior_only_df = text.classify_news(bulletins_df, text.fit_classifier(bulletins_df))
    single_class_df = text.classify_news(
        bulletins_df, text.fit_classifier(bulletins_df.where("category = 'b'"))
    )

    assert (
        values(prior_only_df, "predicted_category", "confidence")
        == [("a", pytest.approx(0.75))] * 4
    )
    assert (
        values(single_class_df, "predicted_category", "confidence") == [("b", 1.0)] * 4
    )


def test_classifier_beats_majority_class_baseline_and_is_deterministic(
    spark, small_data, classified
):
    predictions_pdf = classified.to_pandas()

    test_pdf = predictions_pdf[predictions_pdf.split == "test"]
    accuracy = (test_pdf.predicted_category == test_pdf.category).mean()
    assert (
        accuracy >= predictions_pdf.category.value_counts(normalize=True).max() + 0.25
    )
    assert predictions_pdf.confidence.between(
        1 / predictions_pdf.category.nunique(), 1
    ).all()
    assert_same_rows(
        jobs.news_category_classifier(spark, small_data).toArrow(), classified
    )


def test_metrics_match_holdout_predictions(spark, small_data, classified):
    test_pdf = classified.to_pandas().query("split == 'test'")

    metrics = collect_records(jobs.news_classifier_metrics(spark, small_data))

    weighted_f1 = sum(row["class_f1"] * row["support"] for row in metrics) / len(
        test_pdf
    )
    for row in metrics:
        actual, predicted = (
            test_pdf[c] == row["category"] for c in ("category", "predicted_category")
        )
        counts = (actual.sum(), predicted.sum(), (actual & predicted).sum())
        assert (row["support"], row["predicted_count"], row["correct_count"]) == counts
        assert row["class_f1"] == pytest.approx(2 * counts[2] / (counts[0] + counts[1]))
        assert row["accuracy"] == pytest.approx(
            (test_pdf.category == test_pdf.predicted_category).mean()
        )
        assert (row["f1_score"], row["total_rows"]) == (
            pytest.approx(weighted_f1),
            len(classified),
        )


def test_risk_job_keeps_latest_report_per_title_and_district(
    spark, rough_data, warehouse
):
    latest_records = query(
        rough_data,
        """
        SELECT seq, category, anomalous IS TRUE AS anomalous
        FROM items LEFT JOIN latest_states USING (district)
        QUALIFY rank() OVER (PARTITION BY title, district ORDER BY received_at DESC, seq DESC) = 1
        """,
    )

    jobs.news_risk_job(spark, rough_data, warehouse.root)
    first_run_records = collect_records(warehouse.keyed(NEWS_REPORTS).read(), "seq")
    reports_df = jobs.news_risk_job(spark, rough_data, warehouse.root)

    columns = ("seq", "original_category", "correlated_with_physical_anomaly")
    assert values(reports_df, *columns) == sorted(
        tuple(row.values()) for row in latest_records
    )
    assert (
        collect_records(warehouse.keyed(NEWS_REPORTS).read(), "seq")
        == first_run_records
    )
    assert warehouse.published(CLASSIFIER_METRICS).count() == 1
    for row in first_run_records:
        base_risk = news.CATEGORY_RISK.get(row["predicted_category"], 0.3)
        weight = news.SEVERITY_WEIGHT.get(row["severity"], 0.5)
        assert row["risk_score"] == pytest.approx(base_risk * weight)


def test_risk_job_writes_nothing_with_too_few_bulletins(spark, tmp_path, warehouse):
    data_dir = write_tables(
        tmp_path / "data", news_bulletins=[make_bulletin(), make_bulletin(category="x")]
    )

    assert jobs.news_risk_job(spark, data_dir, warehouse.root).count() == 0
    assert not Path(warehouse.root).exists()


def test_long_text_is_not_truncated(spark, tmp_path):
    rows = [make_bulletin(title=None, description="ligne haute " * 200_000 + "dernier")]
    data_dir = write_tables(tmp_path, news_bulletins=rows)

    word_counts = values(jobs.news_word_cloud(spark, data_dir), "word", "occurrences")
    term_counts = values(jobs.news_tfidf_weights(spark, data_dir), "term", "term_count")

    assert word_counts == [("dernier", 1), ("haute", 200_000), ("ligne", 200_000)]
    assert {("haute dernier", 1), ("haute ligne", 199_999)} <= set(term_counts)
