import random
import re

import numpy as np
import pytest

from gaugeloom.llm import queries
from gaugeloom.llm.containment import ContainmentIndex
from gaugeloom.llm.license_notices import PHRASES, TEMPLATES
from gaugeloom.llm.licenses import scan_licenses
from tests.llm.corpus import (
    create_documents,
    make_edge_case_rows,
    generate_text,
    sort_rows,
)


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_phrase_matches(words):
    tokenized_phrases = [(label, phrase.split()) for label, phrase in PHRASES]
    return [
        (label, pos)
        for label, tokens in tokenized_phrases
        for pos in range(len(words))
        if words[pos : pos + len(tokens)] == tokens
    ]


def reference_template_matches(words, threshold):
    bigrams = list(zip(words, words[1:]))
    for template_id, (label, template) in enumerate(TEMPLATES):
        template_words = tokenize(template)
        template_bigrams = set(zip(template_words, template_words[1:]))
        stride = 1 << (len(template_words) - 2).bit_length()
        for start in range(0, len(bigrams), stride):
            containment = len(
                template_bigrams.intersection(bigrams[start : start + 2 * stride])
            ) / len(template_bigrams)
            if containment >= threshold:
                yield label, template_id, start, containment


@pytest.mark.parametrize("threshold", [0.3, 0.7, 0.8, 1.0])
def test_containment_join_matches_brute_force(threshold):
    rng = random.Random(5)
    templates = [set(rng.sample(range(24), rng.randint(3, 12))) for _ in range(40)]
    blocks = [set(rng.sample(range(24), rng.randint(0, 22))) for _ in range(300)]
    index = ContainmentIndex(
        [np.array(list(tokens)) for tokens in templates], 24, threshold
    )
    block_token_pairs = np.array(
        [
            (block_id, token)
            for block_id, tokens in enumerate(blocks)
            for token in tokens
        ]
        * 2
    )
    scores = [
        (b, t, len(template & block) / len(template))
        for b, block in enumerate(blocks)
        for t, template in enumerate(templates)
    ]
    assert list(zip(*index.join(*block_token_pairs.T))) == [
        row for row in scores if row[2] >= threshold
    ]


def test_license_hits_match_brute_force(spark):
    rng = random.Random(7)

    def generate_noisy_notice(seed):
        # Append a license notice to synthetic text, deliberately dropping some of its words.
        notice = rng.choice([*TEMPLATES, *PHRASES])[1].split()
        return " ".join(
            [
                generate_text(seed, rng.randint(0, 40)),
                *(word for word in notice if rng.random() > 0.06),
            ]
        )

    rows = [
        (
            doc_id,
            f"{generate_noisy_notice(doc_id)}\n{generate_noisy_notice(-doc_id).upper()}",
        )
        for doc_id in range(120)
    ]
    rows += [
        *make_edge_case_rows(),
        (200, "cc by"),
        (201, "nc cc_by-NC cc by ncé"),
        (202, generate_text(1, 50_000) + " CC BY-NC"),
    ]
    scanned = scan_licenses(create_documents(spark, rows)).collect()
    assert len(scanned) == len(rows) and any(
        hit.containment < 1 for row in scanned for hit in row.template_hits
    )
    for row in scanned:
        words = tokenize(row.text)
        assert (row.n_words, row.key) == (len(words), {"kept": 1})
        assert sort_rows(row.phrase_hits) == sort_rows(reference_phrase_matches(words))
        assert sort_rows(row.template_hits) == sort_rows(
            reference_template_matches(words, 0.8)
        )


def test_handles_empty_input(spark):
    assert scan_licenses(create_documents(spark, [])).isEmpty()
    assert scan_licenses(create_documents(spark, [(1, None)])).first().n_words == 0
    assert (
        scan_licenses(
            create_documents(spark, [(1, "cc by nc")]), phrases=[], templates=[]
        )
        .first()
        .phrase_hits
        == []
    )


def test_query_matches_brute_force(spark, sample_dir):
    texts = dict(
        queries.read(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
    for row in queries.license_scan(spark, sample_dir).collect():
        words = tokenize(texts.pop(row.doc_id))
        phrase_hits, template_hits = reference_phrase_matches(words), list(
            reference_template_matches(words, 0.8)
        )
        positions = [pos for _, pos in phrase_hits]
        labels = [
            ",".join(sorted({hit[0] for hit in hits}))
            for hits in (phrase_hits, phrase_hits + template_hits)
        ]
        score = 1 if phrase_hits else max((hit[3] for hit in template_hits), default=0)
        assert row[1:] == (
            len(words),
            len(phrase_hits),
            min(positions, default=None),
            max(positions, default=None),
            *labels,
            score,
        )
    assert not texts
