import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from eventpulse.llm.packing import (
    Piece,
    fill_windows,
    pack_documents,
    plan_steps,
    build_training_sequences,
)
from eventpulse.llm.queries import TOKENIZER_FILE, packing_manifest
from eventpulse.llm.tokenizing import Encoder, pack_ids
from eventpulse.session import materialize
from tests.llm.support import make_edge_case_rows, table
from tests.support import records


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_pieces(lengths) -> list[Piece]:
    return [Piece(n, b"", 0, length) for n, length in enumerate(lengths)]


def test_long_windows_are_filled_with_whole_short_documents_before_splitting():
    windows = fill_windows(make_pieces([21, 13, 3, 6, 4, 4]), tiers=[4, 8, 16])
    layout = [(w.context, [(p.doc_id, p.length) for p in w.pieces]) for w in windows]
    assert layout == [
        (16, [(0, 16)]),
        (16, [(1, 13), (2, 3)]),
        (8, [(3, 6), (4, 2)]),
        (8, [(0, 5), (4, 2), (5, 1)]),
        (4, [(5, 3)]),
    ]


def test_steps_use_one_tier_and_balance_attention_cost_across_pools():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6, 1)) + 1 for _ in range(20_000)]
    steps = list(
        plan_steps(make_pieces(lengths), [1024, 4096], devices=4, pool_tokens=1 << 22)
    )
    window_usage = [
        (w.context, sum(p.length for p in w.pieces)) for step in steps for w in step
    ]
    assert sum(tokens for _, tokens in window_usage) == sum(lengths)
    assert sum(context != tokens for context, tokens in window_usage) <= 1
    assert all(len({w.context for w in step}) == 1 for step in steps)
    assert sum(len(step) * step[0].context != 4 * 4096 for step in steps) <= 2
    assert (
        np.median([step[0].attention_cost / step[-1].attention_cost for step in steps])
        < 1.02
    )


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_pieces_of_edge_case_rows_reassemble_to_document_token_ids(spark, name):
    docs = [*make_edge_case_rows(), (6, "IT'S <|endoftext|> ΣΑΣ\x0b1\x1c2  ́e\x85.")]
    pieces = records(pack_documents(table(spark, docs), tokenizer_path(name), end_id=2))
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        doc_pieces = [piece for piece in pieces if piece["doc_id"] == doc_id]
        indexed_ids = [
            pair
            for p in doc_pieces
            for pair in enumerate(np.frombuffer(p["ids"], "<u4").tolist(), p["start"])
        ]
        assert sorted(indexed_ids) == sorted(
            list(enumerate(ids)) * docs.count((doc_id, text))
        )
        assert {piece["doc_tokens"] for piece in doc_pieces} == {len(ids)}


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_encoder_fast_paths_match_reference_tokenizer(name):
    # Synthetic random text mixing input that takes a fast path with input that must not.
    parts = [
        *map(chr, range(384)),
        *" \n.,!'aeÉß" * 30,
        "'s",
        "\u0301",
        "Σ",
        "<|endoftext|>",
    ]
    rng = random.Random(0)
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(5000)]
    texts += [f"{chr(code)} a{chr(code)} {chr(code)}a," for code in range(384)]
    expected = [
        pack_ids(tokenizer.encode(text, add_special_tokens=False).ids) for text in texts
    ]
    encode = Encoder(tokenizer.to_str())
    assert encode(pa.array(texts)).to_pylist() == expected
    assert encode(pa.array(texts)[100:200]).to_pylist() == expected[100:200]
    assert encode(pa.array([""])).to_pylist() == [b""]


def test_sequences_contain_ordered_pieces_followed_by_padding(spark):
    pieces = materialize(
        pack_documents(table(spark, make_edge_case_rows()), tokenizer_path(), end_id=2)
    )
    expected = defaultdict(list)
    for piece in pieces.orderBy("offset").collect():
        expected[piece.sequence_id].append(piece)
    for sequence in build_training_sequences(pieces, pad_id=70_000).collect():
        sequence_pieces = expected.pop(sequence.sequence_id)
        padding = (70_000).to_bytes(4, "little") * (
            sequence.context - sum(sequence.lengths)
        )
        assert (
            sequence.ids == b"".join(piece.ids for piece in sequence_pieces) + padding
        )
        assert list(zip(sequence.doc_ids, sequence.lengths)) == [
            (p.doc_id, p.length) for p in sequence_pieces
        ]
    assert not expected and build_training_sequences(pieces.limit(0)).isEmpty()


def test_sequence_ids_do_not_collide_across_coalesced_partitions(spark):
    pieces = pack_documents(
        table(spark, [(n, "a") for n in range(9)]), tokenizer_path(), end_id=2
    )
    assert len(set(pieces.coalesce(1).select("sequence_id", "offset").collect())) == 9


def test_sample_manifest_has_valid_checksums_and_full_contiguous_sequences(
    spark, small_sample
):
    tokenizer = Tokenizer.from_file(tokenizer_path())
    token_ids = {
        doc["doc_id"]: np.array(
            [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 2], "<u4"
        )
        for doc in pq.read_table(f"{small_sample}/documents.parquet").to_pylist()
    }
    pieces = packing_manifest(spark, small_sample).toPandas().sort_values("offset")
    for piece in pieces.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert pieces["length"].sum() == sum(map(len, token_ids.values()))
    sequences = pieces.groupby("sequence_id")
    assert (sequences["length"].cumsum() - pieces["length"] == pieces["offset"]).all()
    assert (sequences["length"].sum() != sequences["context"].max()).sum() <= 1
