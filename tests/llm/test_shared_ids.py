"""Key skew: corpora where a single doc_id, possibly null, accounts for a third of all rows."""

import pytest

from tests.llm.brute_force import shingle_components
from tests.llm.corpora import documents, sort_rows, random_text, collect_sorted
from volmill.llm import exact_dedup
from volmill.llm.blocks import Blocks
from volmill.llm.jaccard_join import drop_near_duplicates, jaccard_components
from volmill.llm.shared_ids import split_by_shared_id
from volmill.llm.suffix_dedup import remove_repeated_passages

UNIQUE_ID_ROWS = [(i, random_text(i, 30)) for i in range(100)]
# The hot-ID and null-ID rows each duplicate a text from UNIQUE_ID_ROWS.
HOT_ID_ROWS = [(500, random_text(7, 30)), (None, random_text(8, 30))] * 100


@pytest.fixture
def returned_by(monkeypatch):
    """Return a helper that spies on a function and records its return values."""

    def spy_on(target, name):
        original, results = getattr(target, name), []

        def wrapper(*args):
            results.append(original(*args))
            return results[-1]

        monkeypatch.setattr(target, name, wrapper)
        return results

    return spy_on


@pytest.mark.parametrize(
    "ids, own, shared",
    [
        ([], [], []),
        ([1, 2, None], [1, 2, None], []),
        ([1, 2, 2, None, None], [1], [2, 2, None, None]),
    ],
)
def test_every_row_is_in_exactly_one_split(spark, ids, own, shared):
    splits = split_by_shared_id(documents(spark, [(doc_id, "text") for doc_id in ids]))
    assert [
        [doc_id for (doc_id,) in collect_sorted(split, "doc_id")] for split in splits
    ] == [own, shared]


def test_exact_dedup_shuffles_one_row_per_hot_id(spark, returned_by):
    splits = returned_by(exact_dedup, "_split")
    marked = exact_dedup.mark_exact_duplicates(
        documents(spark, UNIQUE_ID_ROWS + [(500, "hot"), (None, "nameless")] * 100)
    )
    assert collect_sorted(
        marked.where("group_size = 100").groupBy("keep_id", "kept").count(), "*"
    ) == [
        (500, False, 99),
        (500, True, 1),
        (None, False, 99),
        (None, True, 1),
    ]
    ((_, shuffled),) = splits
    assert shuffled.count() == len(UNIQUE_ID_ROWS) + 2


def test_suffix_dedup_processes_duplicate_rows_once_and_returns_all_of_them(
    spark, returned_by
):
    blocks = returned_by(Blocks, "of")
    distinct_row = (500, random_text(500, 30))
    result = remove_repeated_passages(
        documents(spark, [*UNIQUE_ID_ROWS, *HOT_ID_ROWS, distinct_row])
    )
    unchanged = [
        (doc_id, text.encode()) for doc_id, text in [*UNIQUE_ID_ROWS, distinct_row]
    ]
    assert result.columns == ["doc_id", "n_bytes", "removed", "kept"]
    assert collect_sorted(result, "doc_id", "kept") == sort_rows(
        unchanged + [(doc_id, b"") for doc_id, _ in HOT_ID_ROWS]
    )
    assert blocks[0].rows.count() == len(UNIQUE_ID_ROWS) + 3


def test_jaccard_join_uses_max_text_per_hot_id(spark, returned_by):
    blocks = returned_by(Blocks, "of")
    docs = documents(
        spark,
        UNIQUE_ID_ROWS + HOT_ID_ROWS + [(500, f"a lesser text {i}") for i in range(50)],
    )
    assert collect_sorted(jaccard_components(docs), "*") == shingle_components(
        [*UNIQUE_ID_ROWS, HOT_ID_ROWS[0]]
    )
    assert blocks[0].rows.count() == len(UNIQUE_ID_ROWS) + 1


def test_near_dedup_keeps_one_intact_row_per_hot_id(spark):
    tied_rows = [(500, "text 49", f"lesser source {i}") for i in range(9)]
    docs = documents(
        spark,
        UNIQUE_ID_ROWS
        + [(500, f"text {i:02d}", f"source {i}") for i in range(50)]
        + tied_rows,
    )
    assert collect_sorted(
        drop_near_duplicates(docs).where("doc_id = 500"), "text", "source"
    ) == [("text 49", "source 49")]
