import random
import re
from functools import cache

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugeloom.llm.crowded_segments import refine_skewed_probes
from gaugeloom.llm.edit_distance import bigram_parity, may_be_within_edits, within_edits
from gaugeloom.llm.line_dedup import remove_repeated_lines
from gaugeloom.session import HOT_KEY_ROWS_SETTING, configure_session
from tests.llm.corpus import (
    create_documents,
    create_dataframe,
    make_edge_case_rows,
    get_executed_plan,
    generate_text,
    sort_rows,
)


@cache
def is_within(a, b, edits):
    prefix_length = next(
        (pos for pos, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
    )
    a, b = a[prefix_length:], b[prefix_length:]
    if not (a and b and edits):
        return max(len(a), len(b)) <= edits
    return any(is_within(a[i:], b[j:], edits - 1) for i, j in ((1, 1), (1, 0), (0, 1)))


def apply_random_edits(text, n_edits, rng):
    for _ in range(n_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "k", "é", "😀"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


def reference_dedup(rows, max_edits, min_length):
    seen, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines = []
        for raw_line in text.split("\n"):
            line = raw_line.strip(" \t\r")
            candidates = (
                other for other in seen if min(len(other), len(line)) >= min_length
            )
            if (
                not line
                or line not in seen
                and not any(is_within(line, other, max_edits) for other in candidates)
            ):
                retained_lines.append(raw_line)
            seen.add(line)
        result.append(
            (
                doc_id,
                "\n".join(retained_lines),
                text.count("\n") + 1,
                text.count("\n") + 1 - len(retained_lines),
            )
        )
    return result


def test_edit_distance_predicates_match_recursive_reference(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aké😀", k=rng.choice([0, 1, 2, 5, 9, 30, 150])))
        for _ in range(1500)
    ]
    pairs = [(text, apply_random_edits(text, rng.randint(0, 8), rng)) for text in texts]
    a = F.col("a")
    b = F.col("b")
    limits = (0, 1, 3, 5)
    exact = F.array(*(within_edits(a, b, limit) for limit in limits))
    prefilter = F.array(
        *(
            may_be_within_edits(bigram_parity(a), bigram_parity(b), limit)
            for limit in limits
        )
    )
    rows = (
        create_dataframe(spark, [*pairs, (None, "a")], "a string, b string")
        .select(a, b, exact, prefilter)
        .collect()
    )
    for left, right, exact_results, prefilter_results in rows:
        assert exact_results == [
            left is not None and is_within(left, right, limit) for limit in limits
        ], (left, right)
        assert all(
            is_candidate
            for is_candidate, is_match in zip(prefilter_results, exact_results)
            if is_match
        )


@pytest.mark.parametrize(
    ("session", "max_edits", "min_length"),
    [("spark", 3, 32), ("spark_as_if_large", 2, 6)],
)
def test_line_dedup_matches_brute_force(request, session, max_edits, min_length):
    rng = random.Random(max_edits)
    # These lengths are the boundaries where the segment width changes.
    base_lines = [
        generate_text(length, 200)[:length]
        for length in (5, 8, 24, 32, 40, 48, 64, 96, 128, 192, 256)
    ] + ["", "ka" * 30]
    lines = [
        apply_random_edits(rng.choice(base_lines), rng.randint(0, 5), rng)
        + rng.choice(["", "", " \r"])
        for _ in range(420)
    ]
    rows = [(doc_id, "\n".join(lines[doc_id::60])) for doc_id in range(60)]
    docs = create_documents(request.getfixturevalue(session), rows[::-1])
    deduped_df = remove_repeated_lines(docs, max_edits=max_edits, min_length=min_length)
    actual = deduped_df.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert sort_rows(actual) == sort_rows(reference_dedup(rows, max_edits, min_length))


def test_handles_edge_case_rows(spark):
    long_text = generate_text("long", 40_000)
    rows_with_duplicates = [
        (9500, f"X{long_text[1:]}Y\n\nnew\nnew"),
        (1, generate_text("no id")),
    ]
    deduped_df = remove_repeated_lines(
        create_documents(spark, [*make_edge_case_rows(), *rows_with_duplicates])
    )
    expected = [
        (doc_id, text, 0 if text is None else text.count("\n") + 1, 0)
        for doc_id, text in make_edge_case_rows()
    ]
    expected += [(9500, "\nnew", 4, 2), (1, "", 1, 1)]
    actual = deduped_df.collect()
    assert sort_rows(
        (row.doc_id, row.text, row.n_lines, row.n_removed) for row in actual
    ) == sort_rows(expected)
    assert all(row.line == row.key == row["a.b c"] == {"kept": 1} for row in actual)


def test_deduplicates_skewed_input_without_cross_joins_or_python_udfs(
    spark, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path, **options):
        plans.append(get_executed_plan(writer._df))
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    near_duplicate_expr = "concat('this made-up line differs only here: ', lpad(conv(id, 10, 36), 3, '0'), ', and goes on')"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id",
        f"if(id % 3 = 0, {near_duplicate_expr}, sha1(string(id))) AS text",
    )
    unchanged_df = remove_repeated_lines(docs).where("n_removed = 0")
    assert (
        unchanged_df.count(),
        unchanged_df.where("doc_id % 3 = 0").first().doc_id,
    ) == (20_001, 0)
    assert plans and not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        " ".join([*plans, get_executed_plan(unchanged_df)]),
    )


def test_templated_line_dedup_matches_brute_force(spark):
    session = configure_session(spark.newSession())
    rng = random.Random(5)
    session.conf.set(HOT_KEY_ROWS_SETTING, "1")
    order_ids = ["".join(rng.choices("abcdefghijklmnoé😀", k=20)) for _ in range(150)]
    order_ids += [
        apply_random_edits(order_id, rng.randint(1, 5), rng) for order_id in order_ids
    ]
    lines = [
        apply_random_edits(
            f"a made-up notice for the order {order_id}, sent today",
            rng.randint(0, 1),
            rng,
        )
        for order_id in order_ids
    ]
    rows = list(enumerate(rng.sample(lines, len(lines))))
    actual = (
        remove_repeated_lines(create_documents(session, rows))
        .select("doc_id", "text", "n_lines", "n_removed")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(reference_dedup(rows, 3, 32))
    assert 50 < sum(row.n_removed for row in actual) < 150


def test_refining_skewed_probes_reduces_candidate_pairs(spark):
    line_expr = "concat(repeat('+', int(id % 2) * 3), 'a made-up notice for the order ', md5(string(id div 2)))"
    entry_expr = f"named_struct('place', id, 'length', length({line_expr}), 'line', {line_expr}) AS entry"
    lines_df = spark.range(12_000).selectExpr("0L AS probe", entry_expr)
    probes_df, index_df = refine_skewed_probes(
        lines_df, lines_df.withColumnRenamed("entry", "earlier"), 3
    )
    candidate_pairs_df = probes_df.join(index_df, "probe").selectExpr(
        "entry.place AS own", "earlier.place AS other"
    )
    assert candidate_pairs_df.count() < 12_000**2 / 100
    assert (
        candidate_pairs_df.where("own div 2 = other div 2").distinct().count()
        == 2 * 12_000
    )


def test_handles_empty_input(spark):
    assert remove_repeated_lines(create_documents(spark, [])).isEmpty()
