import random
from collections import Counter
from fractions import Fraction
from itertools import combinations, product

from pyspark.sql.functions import split

from gridflow.llm import quotas
from gridflow.llm.mixing import mix_sources, explode_copies
from gridflow.llm.quotas import allocate_capped_shares, solve_min_cost_flow
from tests.llm.corpus import documents, preserves_extra_columns


def test_excess_over_cap_is_redistributed():
    caps = {
        "a": Fraction(10),
        "b": Fraction(55),
        "c": Fraction(100),
        "unweighted": Fraction(9),
    }

    shares = allocate_capped_shares(Fraction(100), {"a": 3, "b": 2, "c": 1}, caps)

    assert shares == {"a": 10, "b": 55, "c": 35, "unweighted": 0}


def test_min_cost_max_flow_matches_brute_force(monkeypatch):
    monkeypatch.setattr(quotas, "COST_STEPS_PER_PASS", 1)
    rng = random.Random(6)
    all_patterns = [
        pattern for size in (1, 2, 3) for pattern in combinations("abc", size)
    ]
    for _ in range(60):
        sizes = {pattern: rng.randint(1, 3) for pattern in rng.sample(all_patterns, 3)}
        demand = {source: rng.randrange(6) for source in "abc"}

        def is_feasible(supply: dict) -> bool:
            groups = (
                group for size in (1, 2, 3) for group in combinations(sizes, size)
            )
            return all(
                sum(map(supply.get, group)) <= sum(map(demand.get, set().union(*group)))
                for group in groups
            )

        def compute_objective(supply: dict) -> tuple[int, int]:
            cost = sum(
                token // sizes[key] for key in sizes for token in range(supply[key])
            )
            return sum(supply.values()), -cost

        flow = solve_min_cost_flow(sizes, demand, max_passes=2)

        allocations = product(*(range(2 * size + 1) for size in sizes.values()))
        candidates = filter(
            is_feasible, (dict(zip(sizes, amounts)) for amounts in allocations)
        )
        assert compute_objective(sum(map(Counter, flow.values()), Counter())) == max(
            map(compute_objective, candidates)
        )
        for source, by_pattern in flow.items():
            assert sum(by_pattern.values()) <= demand[source]
            assert all(
                source in pattern and amount >= 0
                for pattern, amount in by_pattern.items()
            )


def test_sources_reach_targets_regardless_of_row_order_and_partitioning(
    spark, many_partitions
):
    rng = random.Random(7)
    sources = ["hot"] * 300 + ["small"] * 10 + [None] * 90 + ["unweighted"] * 5
    rows = [
        (n, "word " * rng.randint(1, 40), source) for n, source in enumerate(sources)
    ]
    rows += [
        (900, None, "small"),
        (901, "", "hot"),
        (None, "no id", "hot"),
        *[(902, "a b")] * 2,
    ]
    weights = {"hot": 1, "small": 1, None: 1, "web": 1}

    mixed_rows = mix_sources(documents(spark, rows), weights, budget=0.8).collect()
    reordered_df = mix_sources(
        documents(spark, rows[::-1], parts=1), weights, budget=0.8
    )

    assert Counter(mixed_rows) == Counter(reordered_df.collect())
    assert explode_copies(reordered_df).count() == sum(row.copies for row in mixed_rows)
    targets = {row.source: row.target for row in mixed_rows}
    assert abs(sum(targets.values()) - 0.8 * sum(row.size for row in mixed_rows)) < 1e-6
    for source, target in targets.items():
        source_rows = [row for row in mixed_rows if row.source == source]
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= 2
    copies = {(row.source, row.copies) for row in mixed_rows if row.size}
    assert copies == {
        ("hot", 0),
        ("hot", 1),
        (None, 1),
        (None, 2),
        ("small", 2),
        ("web", 2),
        ("unweighted", 0),
    }
    assert not any(row.copies for row in mixed_rows if not row.size)
    assert preserves_extra_columns(mixed_rows)


def test_shared_documents_are_assigned_to_avoid_upsampling(spark):
    memberships = ["books"] * 40 + ["books code"] * 16 + ["code"] * 8 + [None]
    docs_df = documents(
        spark, [(n, "one", sources) for n, sources in enumerate(memberships)]
    )

    mixed_df = mix_sources(
        docs_df, {"books": 40, "code": 24}, 64 / 65, sources=split("source", " ")
    )

    assert {(row.source, row.copies) for row in mixed_df.collect()} == {
        ("books", 1),
        ("books code", 1),
        ("code", 1),
        (None, 0),
    }


def test_empty_corpus_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), {"web": 1}).collect() == []
