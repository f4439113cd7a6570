import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from careloom.llm import queries
from careloom.llm.token_ledger import TokenLedger
from careloom.llm.tokenizer import Tokenizer
from careloom.sources.warehouse import Draft
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import make_documents_df, make_edge_case_rows, generate_prose


def load_tokenizer(filename):
    return Tokenizer.from_file(Path(os.environ["TOKENIZER_DIR"], filename))


def compute_reference_counts(rows, tokenizer):
    totals = defaultdict(int)
    for _, text, lang, source in rows:
        counts = [1, len((text or "").encode()), *tokenizer.count([text or ""])]
        totals[source, lang, tokenizer.version] += np.array(counts)
    return [(*group_key, *counts.tolist()) for group_key, counts in totals.items()]


def ids(spark, *doc_ids):
    return make_documents_df(spark, [(doc_id, None) for doc_id in doc_ids])


def test_tiktoken_and_json_counts_match_including_long_whitespace():
    texts = [
        "",
        "Hello world",
        "<|endoftext|> é😀",
        generate_prose(0, 300, "cc"),
        f"a{' ' * 1_100_000}b\n",
    ]
    counts = load_tokenizer("byte_bpe_50k.tiktoken").count(texts)
    assert counts[:2] == [0, 2]
    assert counts == load_tokenizer("byte_bpe_50k.json").count(texts)


def test_totals_reflect_inserts_updates_and_deletes(spread_out, tmp_path):
    spark = spread_out
    tokenizer = Tokenizer.from_file()
    ledger = TokenLedger(spark, str(tmp_path))
    initial_rows = [
        (1, "one", "aa", "web"),
        (2, "two", "aa", "web"),
        (3, "three", "bb", "books"),
    ]
    assert ledger.commit(
        7,
        [tokenizer],
        upserts=make_documents_df(spark, initial_rows + make_edge_case_rows()),
    )
    distinct_edge_cases = list(dict.fromkeys(make_edge_case_rows()))
    assert_same_rows(
        collect_sorted_rows(ledger.totals()),
        compute_reference_counts(initial_rows + distinct_edge_cases, tokenizer),
    )

    updated_rows = [
        (1, "one, now longer", "aa", "web"),
        (2, "two", "cc", None),
        (4, "new", "aa", "web"),
    ]
    changes = {
        "upserts": make_documents_df(
            spark, [*updated_rows, (4, "", "bb", "web"), (5, "gone", "aa", "web")]
        ),
        "deletes": ids(spark, 3, 3, 5, 77, None),
    }
    assert ledger.commit(8, [tokenizer], **changes)
    assert not TokenLedger(spark, str(tmp_path)).commit(8, [tokenizer], **changes)
    assert not ledger.commit(
        7, [tokenizer], upserts=make_documents_df(spark, initial_rows)
    )
    assert_same_rows(
        collect_sorted_rows(ledger.totals()),
        compute_reference_counts(updated_rows + distinct_edge_cases, tokenizer),
    )

    ledger.commit(
        9,
        [tokenizer],
        upserts=make_documents_df(spark, initial_rows[2:]),
        deletes=ids(spark, 5),
    )
    assert_same_rows(
        collect_sorted_rows(ledger.totals()),
        compute_reference_counts(
            updated_rows + initial_rows[2:] + distinct_edge_cases, tokenizer
        ),
    )
    with pytest.raises(ValueError, match="cannot follow"):
        ledger.commit(11, [tokenizer])


def test_update_removes_stale_counts_for_other_tokenizers(spark):
    old_tokenizer = Tokenizer.from_file()
    new_tokenizer = load_tokenizer("piece_bpe_32k.model")
    ledger = TokenLedger(spark)
    unchanged = (1, "same", "aa", "web")
    before = (2, "was", "aa", "web")
    after = (2, "is", "aa", "web")
    ledger.commit(
        0, [old_tokenizer], upserts=make_documents_df(spark, [unchanged, before])
    )
    ledger.commit(
        1, [new_tokenizer], upserts=make_documents_df(spark, [unchanged, after])
    )
    assert_same_rows(
        collect_sorted_rows(ledger.totals()),
        compute_reference_counts([unchanged], old_tokenizer)
        + compute_reference_counts([unchanged, after], new_tokenizer),
    )


def test_failed_commit_leaves_ledger_unchanged(spark, monkeypatch):
    tokenizer = Tokenizer.from_file()
    ledger = TokenLedger(spark)
    rows = [(1, "one", "aa", "web")]
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(Draft, "publish", lambda draft: 1 / 0)
        ledger.commit(0, [tokenizer], upserts=make_documents_df(spark, rows))
    assert ledger.last_batch() is None and collect_sorted_rows(ledger.totals()) == []
    ledger.commit(0, [tokenizer], upserts=make_documents_df(spark, rows))
    assert collect_sorted_rows(ledger.totals()) == compute_reference_counts(
        rows, tokenizer
    )


def test_empty_batch(spark):
    ledger = TokenLedger(spark)
    assert ledger.commit(
        0, [Tokenizer.from_file()], upserts=make_documents_df(spark, [])
    )
    assert ledger.last_batch() == 0 and collect_sorted_rows(ledger.totals()) == []


def test_query_matches_reference_counts(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").drop_columns("n_chars")
    expected = compute_reference_counts(
        [row.values() for row in table.to_pylist()], Tokenizer.from_file()
    )
    assert_same_rows(
        collect_sorted_rows(queries.token_totals(spark, sample_dir)), expected
    )
