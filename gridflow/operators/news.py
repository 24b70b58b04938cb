"""News bulletins: text processing, risk scoring and correlation with grid state."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    desc,
    get,
    lit,
    posexplode_outer,
    sort_array,
)

from gridflow.functions.clock import (
    CYCLE,
    HOUR,
    MICROSECOND,
    event_time,
    seconds_between,
)
from gridflow.functions.exact import format_two_decimals
from gridflow.functions.labels import map_lookup
from gridflow.functions.text import (
    is_not_blank,
    contains_any_word,
    format_summary_line,
    tokens,
)
from gridflow.operators.districts import latest_states
from gridflow.operators.filters import filter_not_null
from gridflow.operators.joins import lookup_join
from gridflow.operators.ordering import get_latest_rows, newest_per_key, top_n_per_key
from gridflow.operators.risk import FAULT_SHARE_THRESHOLD
from gridflow.operators.temporal import as_of_join, aggregate_events_in_window

REPORT_KEY = ("title", "district")

LABEL_DEFAULTS = {"category": "unknown", "district": "unknown", "severity": "low"}

# Base supply risk per news category, and the severity weights that scale it.
CATEGORY_RISK = {
    "incident": 0.95,
    "maintenance": 0.7,
    "weather_risk": 0.65,
    "industrial_activity": 0.6,
    "public_event": 0.5,
    "normal_news": 0.1,
}
DEFAULT_CATEGORY_RISK = 0.3
SEVERITY_WEIGHT = {"high": 1.0, "medium": 0.75, "low": 0.4}
DEFAULT_SEVERITY_WEIGHT = 0.5

# French for failure, power cut and overload.
OUTAGE_KEYWORDS = ("panne", "coupure", "surcharge")
INSPECTION_VOLTAGE_THRESHOLD = 215

FEED_LENGTH = 20
WORD_CLOUD_SIZE = 50
WORD_CLOUD_MIN_WORD_LENGTH = 4
CONFIRMATION_WINDOW = CYCLE


def fill_missing_labels(bulletins: DataFrame) -> DataFrame:
    """Fill null category, district and severity values with defaults."""
    return bulletins.fillna(LABEL_DEFAULTS)


def full_text() -> Column:
    """Concatenate a bulletin's title and description, separated by a space."""
    return concat_ws(
        " ", *(coalesce(column, lit("")) for column in ("title", "description"))
    )


def prepare_bulletins(bulletins: DataFrame) -> DataFrame:
    """Fill missing labels, add the full ``text`` and drop blank bulletins."""
    return (
        fill_missing_labels(bulletins)
        .withColumn("text", full_text())
        .filter(is_not_blank(col("text")))
    )


def with_risk_score(bulletins: DataFrame, category_col: str = "category") -> DataFrame:
    """Add a ``risk_score`` between 0 and 1, based on ``category_col`` and severity."""
    base_risk = map_lookup(col(category_col), CATEGORY_RISK, DEFAULT_CATEGORY_RISK)
    weight = map_lookup(col("severity"), SEVERITY_WEIGHT, DEFAULT_SEVERITY_WEIGHT)
    # Both factors have two decimal places, so rounding to four gives the exact product.
    return bulletins.withColumn("risk_score", F.round(base_risk * weight, 4))


def with_latest_state(
    bulletins: DataFrame,
    district_reports: DataFrame,
    fault_share: float = FAULT_SHARE_THRESHOLD,
) -> DataFrame:
    """Add the latest state of each bulletin's district and a physical anomaly flag."""
    states = latest_states(district_reports, fault_share=fault_share).selectExpr(
        "district",
        "avg_voltage AS latest_avg_voltage",
        "voltage_drop_count AS latest_voltage_drop_count",
        "district_status AS latest_district_status",
        "anomalous AS correlated_with_physical_anomaly",
    )
    state_defaults = {
        "latest_voltage_drop_count": 0,
        "latest_district_status": "unknown",
        "correlated_with_physical_anomaly": False,
    }
    return lookup_join(bulletins, states, ["district"]).fillna(state_defaults)


def with_state_at_publication(bulletins: DataFrame, districts: DataFrame) -> DataFrame:
    """Join each bulletin to its district's latest state as of publication time."""
    publications = bulletins.select(
        "seq", "district", event_time().alias("published_at")
    )
    states = districts.select(
        "district",
        event_time().alias("stated_at"),
        "cycle_id",
        "avg_voltage",
        "voltage_drop_count",
    )
    state_age = seconds_between(col("as_of.stated_at"), col("published_at"))
    joined = as_of_join(
        publications, states, ["district"], "published_at", ["stated_at", "cycle_id"]
    )
    return joined.select(
        *publications.columns,
        col("as_of.cycle_id").alias("state_cycle_id"),
        "as_of.avg_voltage",
        "as_of.voltage_drop_count",
        state_age.alias("state_age_seconds"),
    )


def deduplicate_reports(bulletins: DataFrame) -> DataFrame:
    """Keep the latest bulletin for each title and district."""
    return newest_per_key(bulletins, REPORT_KEY)


def build_news_feed(bulletins: DataFrame, limit: int = FEED_LENGTH) -> DataFrame:
    """Return the latest distinct reports, ranked from 1, with a risk score and one-line summary."""
    latest_reports = with_risk_score(
        get_latest_rows(deduplicate_reports(bulletins), limit)
    )
    return latest_reports.withColumn("summary", format_report_summary("category"))


def format_report_summary(category_col: str) -> Column:
    """Format a scored report as a one-line summary, reading the category from ``category_col``."""
    risk_label = concat(lit("Risk="), format_two_decimals(col("risk_score")))
    return format_summary_line(
        col("district"), col(category_col), risk_label, col("title")
    )


def compute_term_frequencies(
    documents: DataFrame, terms: Column, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute each term's total count (``occurrences``) and document frequency (``item_count``).

    Sorting a document's terms identifies the first occurrence of each, so both counts are simple
    sums that are partially aggregated before the shuffle, even for very common terms.
    """
    is_first = ~get("terms", col("index") - 1).eqNullSafe(col("term"))
    # posexplode_outer stops Spark from inferring a size filter, which would recompute the terms.
    return (
        documents.select(*group_by, sort_array(terms).alias("terms"))
        .select("*", posexplode_outer("terms").alias("index", "term"))
        .filter(col("term").isNotNull())
        .groupBy(*group_by, "term")
        .agg(count("*").alias("occurrences"), count_if(is_first).alias("item_count"))
    )


def get_top_words(bulletins: DataFrame, limit: int = WORD_CLOUD_SIZE) -> DataFrame:
    """Return the most frequent words per category, ranked from 1, with ties in code point order."""
    counts = compute_term_frequencies(
        fill_missing_labels(bulletins),
        tokens(full_text(), WORD_CLOUD_MIN_WORD_LENGTH),
        ["category"],
    )
    top_terms = top_n_per_key(
        counts, ["category"], [desc("occurrences"), "term"], limit
    )
    return top_terms.selectExpr(
        "category", "position", "term AS word", "occurrences", "item_count"
    )


def find_low_voltage_after_outage_news(
    districts: DataFrame,
    bulletins: DataFrame,
    voltage_threshold: float = INSPECTION_VOLTAGE_THRESHOLD,
    lookback: timedelta = HOUR,
    keywords: Sequence[str] = OUTAGE_KEYWORDS,
) -> DataFrame:
    """Find low-voltage district rows received less than ``lookback`` after an outage bulletin."""
    low_voltage = districts.filter(col("avg_voltage") < voltage_threshold).select(
        "cycle_id", "district", "avg_voltage", "received_at"
    )
    events = bulletins.filter(contains_any_word(full_text(), keywords)).withColumns(
        {"negative_items": lit(1), "last_news_at": col("received_at")}
    )
    matched = aggregate_events_in_window(
        low_voltage,
        events,
        keys=["district"],
        at="received_at",
        before=lookback - MICROSECOND,
        after=timedelta(0),
        totals={"negative_items": F.sum, "last_news_at": F.max},
    )
    return filter_not_null(matched, "negative_items").drop("received_at")


def filter_incident_bulletins(bulletins: DataFrame) -> DataFrame:
    """Return incident bulletins with a non-null district."""
    incidents = filter_not_null(bulletins, "district").filter(
        col("category") == "incident"
    )
    return incidents.select("seq", "district", "received_at")


def confirm_incidents_with_voltage_drops(
    incidents: DataFrame,
    voltage_drops: DataFrame,
    tolerance: timedelta = CONFIRMATION_WINDOW,
) -> DataFrame:
    """Aggregate voltage drops in each incident's district within ``tolerance`` before or after it."""
    events = voltage_drops.withColumns(
        {
            "drop_count": lit(1),
            "min_voltage": col("voltage"),
            "first_drop_at": col("received_at"),
        }
    )
    matched = aggregate_events_in_window(
        incidents,
        events,
        keys=["district"],
        at="received_at",
        before=tolerance,
        after=tolerance,
        totals={"drop_count": F.sum, "min_voltage": F.min, "first_drop_at": F.min},
    )
    return matched.fillna({"drop_count": 0}).withColumn(
        "confirmed", col("drop_count") > 0
    )
