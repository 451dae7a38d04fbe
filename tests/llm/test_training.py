import zlib
from collections import Counter

from pyspark.sql import functions as F

from gaugeloom.llm.training import draw_sample, build_examples, in_fold
from tests.llm.corpus import create_documents, generate_text


def draw_training_sample(docs, **options):
    return draw_sample(
        docs,
        "text",
        build_examples(docs, "text", F.col("lang").alias("label")),
        **options
    )


def test_folds_are_assigned_by_crc32_of_id(spark):
    folds_df = create_documents(
        spark, [(doc_id, "") for doc_id in (None, *range(-5, 20))]
    ).select("doc_id", in_fold("doc_id", 4, 2))
    assert all(
        is_in_fold == (doc_id is not None and zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_in_fold in folds_df.collect()
    )


def test_sample_respects_limits_and_ignores_ids_and_duplicates(spark):
    rows = [
        (doc_id, generate_text(doc_id, 10), "rare" if doc_id < 12 else "common")
        for doc_id in range(400)
    ]
    options = {"max_rows": 40, "max_bytes": 10**6, "balanced": True}
    sample = draw_training_sample(create_documents(spark, rows), **options)
    assert (
        Counter(sample.labels) == {"rare": 12, "common": 28}
        and round(sample.weights.sum()) == 400
    )
    assert (
        draw_training_sample(
            create_documents(spark, [(1, *row[1:]) for row in rows[::-1] * 2]),
            **options
        ).texts
        == sample.texts
    )
    assert (
        0
        < sum(
            map(
                len,
                draw_training_sample(
                    create_documents(spark, rows), **{**options, "max_bytes": 500}
                ).texts,
            )
        )
        <= 500
    )
