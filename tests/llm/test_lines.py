import random
from collections import Counter

from pyspark.sql.functions import col

from gridflow.llm.lines import drop_boilerplate, extract_url_host
from tests.llm.corpus import documents, preserves_extra_columns, uses_python_udf


def brute_force_line_removal(
    rows: list[tuple], ratio: float, min_pages: int
) -> list[tuple]:
    """Return each row's ID, host, cleaned text and dropped line count."""
    host_pages = Counter(host for _, _, host in rows)
    doc_freq = Counter(
        (host, line)
        for _, text, host in rows
        for line in {line.strip() for line in (text or "").split("\n")} - {""}
    )
    boilerplate = {
        key
        for key, n in doc_freq.items()
        if n >= min_pages and n / host_pages[key[0]] > ratio
    }
    results = []
    for doc_id, text, host in rows:
        lines = (text or "").split("\n")
        kept_lines = [line for line in lines if (host, line.strip()) not in boilerplate]
        results.append(
            (doc_id, host, text and "\n".join(kept_lines), len(lines) - len(kept_lines))
        )
    return results


def test_matches_brute_force_with_skewed_hosts_and_edge_cases(spark, many_partitions):
    rng = random.Random(8)

    def make_page() -> str:
        lines = (f"line {int(rng.paretovariate(0.4))}" for _ in range(rng.randrange(6)))
        return "\n".join(rng.choice([line, f" {line}\r", "", " "]) for line in lines)

    rows = [
        (n, make_page(), rng.choice(["hot", "hot", "hot", "a", "b", None]))
        for n in range(400)
    ]
    rows += [
        rows[0],
        rows[1],
        (None, "line 1\nown", "hot"),
        (2, "line 1", "a"),
        (500, None, "a"),
    ]
    rows += [
        (501, "line 1", "tiny"),
        (502, "line 1", "tiny"),
        (503, "line 1\nx\n" * 50_000, "hot"),
    ]
    cleaned_df = drop_boilerplate(documents(spark, rows), ratio=0.05)

    result = cleaned_df.collect()

    actual = [(row.doc_id, row.source, row.text, row.n_dropped) for row in result]
    assert Counter(actual) == Counter(brute_force_line_removal(rows, 0.05, 3))
    assert preserves_extra_columns(result)
    assert not uses_python_udf(cleaned_df)


def test_ratio_threshold_is_exclusive_and_duplicate_pages_can_count_once(spark):
    texts = (
        [f"menu\ntie\n{n}" for n in range(4)] + ["menu", "x", "y"] + ["mirrored"] * 20
    )
    rows = [(n, text, f"https://Site.example/{n}") for n, text in enumerate(texts)]

    cleaned_df = drop_boilerplate(
        documents(spark, rows),
        extract_url_host(col("source")),
        ratio=0.5,
        count_copies=False,
    )

    expected = [f"tie\n{n}" for n in range(4)] + ["", "x", "y"] + ["mirrored"] * 20
    assert [row.text for row in cleaned_df.sort("doc_id").collect()] == expected


def test_empty_corpus_returns_no_rows(spark):
    assert drop_boilerplate(documents(spark, [])).collect() == []
