"""The Merkle manifest, checked against a reference Merkle tree implementation."""

import pytest
from pyspark.sql import functions as F

from tests.llm.brute_force import compute_leaf_hash, merkle_proofs
from tests.llm.corpora import random_text, collect_sorted, table, with_clashing_columns
from volmill.llm import manifest as merkle
from volmill.llm.manifest import (
    Manifest,
    build_manifest,
    unlisted_documents,
    verify_documents,
)

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"
PROOF_COLUMNS = ("doc_id", "leaf", "subroot", "root", "proof", "folded_root")
# Covers sources with 1, fan_out and fan_out + 1 leaves, plus two names that sort differently in UTF-8 and UTF-16.
SOURCE_SIZES = {
    None: 3,
    "": 1,
    "full": 4,
    "over": 5,
    "hot": 150,
    "￿": 2,
    "\U0001f600": 17,
}
ROWS = [
    (1000 * source_index - 7 * n, source, "en", n, f"Word {random_text(n, 3)}")
    for source_index, (source, size) in enumerate(SOURCE_SIZES.items())
    for n in range(size)
]


@pytest.fixture(scope="module")
def manifest(spark):
    return build_manifest(with_clashing_columns(table(spark, ROWS, SCHEMA)), fan_out=4)


def test_saved_manifest_flags_exactly_the_changed_rows(spark, manifest, tmp_path):
    def tamper(row):
        # Simulate tampering by lowercasing the text of some rows.
        return (*row[:4], row[4].lower()) if row[0] % 5 == 0 else row

    manifest.save(str(tmp_path))
    loaded = Manifest.load(spark, str(tmp_path))
    modified_docs = with_clashing_columns(table(spark, map(tamper, ROWS), SCHEMA))
    result = verify_documents(loaded, modified_docs)
    changed_ids = sorted((row[0],) for row in ROWS if tamper(row) != row)
    assert collect_sorted(result, *PROOF_COLUMNS) == merkle_proofs(ROWS, 4, tamper)
    assert collect_sorted(result.where("NOT verified"), "doc_id") == changed_ids
    assert (
        collect_sorted(unlisted_documents(loaded, modified_docs), "doc_id")
        == changed_ids
    )
    assert dict(collect_sorted(loaded.sources, "source", "n_leaves")) == SOURCE_SIZES


def test_missing_row_fails_verification_and_added_row_is_unlisted(spark, manifest):
    modified_docs = table(spark, [*ROWS[1:], (-1, "hot", "en", 3, "new")], SCHEMA)
    failed = verify_documents(manifest, modified_docs).where("NOT verified")
    assert collect_sorted(failed, "doc_id", "folded_root") == [(ROWS[0][0], None)]
    assert collect_sorted(unlisted_documents(manifest, modified_docs), "doc_id") == [
        (-1,)
    ]


def test_root_is_replicated_to_every_lane(manifest):
    root_replicas = merkle._replicate_by_lane(manifest.nodes).where("parent IS NULL")
    assert collect_sorted(root_replicas, "lane") == [
        (lane,) for lane in range(-(-len(ROWS) // merkle.LEAVES_PER_LANE))
    ]


def test_nulls_duplicates_ties_and_long_texts_all_become_leaves(spark):
    rows = [
        (1, "a", "en", 0, ""),
        (1, "a", "en", 0, None),
        (2, "a", None, None, "é" * 3_000_000),
        (None,) * 5,
    ]
    rows += [(3, "a", "-", 1, "1:-")] * 20 + [(None, "a", "en", 1, "x")]
    docs = table(spark, rows, SCHEMA)
    result = verify_documents(build_manifest(docs), docs.orderBy(F.rand(1)))
    assert collect_sorted(result, *PROOF_COLUMNS) == merkle_proofs(rows)
    assert result.where("NOT verified").isEmpty()


def test_single_leaf_is_the_root(spark):
    docs = table(spark, ROWS[:1], SCHEMA)
    leaf = compute_leaf_hash(ROWS[0])
    result = verify_documents(build_manifest(docs), docs)
    assert collect_sorted(result, *PROOF_COLUMNS, "verified") == [
        (ROWS[0][0], leaf, leaf, leaf, b"", leaf, True)
    ]


def test_empty_table_has_no_root_and_invalid_fan_out_raises(spark):
    docs = table(spark, [], SCHEMA)
    empty_manifest = build_manifest(docs)
    assert (
        empty_manifest.root() is None
        and verify_documents(empty_manifest, docs).isEmpty()
    )
    with pytest.raises(ValueError, match="fan_out"):
        build_manifest(docs, fan_out=1)
