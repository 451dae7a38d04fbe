"""Small test tables for the corpus operators. All text here is synthetic."""

import random

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
SYLLABLES = {
    "aa": ["ka", "to", "mi", "su", "re", "no", "ha", "ki"],
    "bb": ["sch", "ung", "ver", "keit", "ö", "ach", "ein", "ß"],
    "cc": ["же", "ло", "ни", "ст", "во", "ра", "ть", "ко"],
}
# Names of the operators' output and intermediate columns, plus names that need quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "score",
    "line",
    "place",
    "stack",
    "block",
    "fingerprint",
    "n_removed",
    "token_ids",
    "decoded",
    "leaks",
    "lang_pred",
    "spans",
    "n_words",
    "host",
    "rule",
    "rank",
    "vector",
    "digest",
    "label",
    "count",
    "_salt",
    "a.b c",
)


def generate_text(seed, n_words=60, lang="aa"):
    rng = random.Random(f"{seed} {lang}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def create_dataframe(spark, rows, schema):
    return spark.createDataFrame(rows, schema).coalesce(2).persist()


def create_documents(spark, rows):
    """Create a documents DataFrame from (doc_id, text[, lang]) rows, adding columns with conflicting names."""
    full_rows = [
        (doc_id, text, lang[0] if lang else None, None, text and len(text) or None)
        for doc_id, text, *lang in rows
    ]
    return with_conflicting_columns(
        create_dataframe(spark, full_rows, DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"map('kept', 1) AS `{name}`" for name in CONFLICTING_COLUMN_NAMES)
    )


def make_edge_case_rows(first_id=9000):
    """Return rows with null, empty, blank, non-alphabetic, non-BMP, very long and duplicate texts.

    Null and duplicate ids are also included.
    """
    texts = [
        None,
        "",
        " \n\t ",
        "12 34 !!",
        "x",
        "😀 𝒳y\x00z",
        generate_text("long", 40_000),
        "k" * 300_000,
    ]
    duplicate_row = first_id + 100, generate_text("repeated")
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (duplicate_row[0], generate_text("same id")),
        (None, generate_text("no id")),
    ]


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()
