"""Tests for sequence packing against direct tokenizer output and a sequential deficit round-robin reference."""

from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from orderloom.llm import tokens
from orderloom.llm.packing import Schedule, assemble_sequences, pack_documents
from orderloom.llm.queries import get_tokenizer_path
from orderloom.llm.tokens import Encoder
from tests.llm.support import document, documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u2028\u3000aé'1!字𠮷。、\x00",
    "  ",
    "'s",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def encoder():
    return Encoder(Path(get_tokenizer_path().removeprefix("file://")).read_text())


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def reference_deficit_round_robin(
    pending: list[list], weights: list[int], length: int
) -> list:
    """Drain the queues in deficit round-robin order, using exact fractions."""
    deficits, stream = Counter(), []
    while active_queues := [queue for queue, items in enumerate(pending) if items]:
        base_quantum = Fraction(length, sum(weights[queue] for queue in active_queues))
        for queue in active_queues:
            num_tokens, deficits[queue] = divmod(
                deficits[queue] + base_quantum * weights[queue], 1
            )
            stream += pending[queue][:num_tokens]
            del pending[queue][:num_tokens]
    return stream


def assert_encoding_matches_reference(encoder: Encoder, texts: list) -> None:
    batches = [
        pa.array(texts, pa.string())[start : start + 2]
        for start in range(0, len(texts), 2)
    ]
    actual = [
        token_ids.tolist()
        for ids, offsets in encoder.encode(batches)
        for token_ids in np.split(ids, offsets[1:-1])
    ]
    assert actual == [reference_token_ids(encoder.tokenizer, text) for text in texts]


@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.none() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join),
        min_size=1,
        max_size=6,
    )
)
def test_per_word_encoding_matches_tokenizer(encoder, texts):
    assert encoder.by_word and encoder.by_rank
    assert_encoding_matches_reference(encoder, texts)


def test_normalizer_disables_per_word_encoding(encoder):
    nfkd_encoder = Encoder(
        encoder.tokenizer.to_str().replace(
            '"normalizer":null', '"normalizer":{"type":"NFKD"}'
        )
    )
    assert not nfkd_encoder.by_word
    assert_encoding_matches_reference(nfkd_encoder, ["ﬁne café", None])


def test_fallback_backend_matches_tokenizer(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "find_spec", lambda _: None)
    fallback_encoder = Encoder(encoder.tokenizer.to_str())
    assert fallback_encoder.by_rank is None
    assert_encoding_matches_reference(fallback_encoder, [prose(50)])


def test_large_text_without_spaces_is_encoded_in_chunks(encoder, monkeypatch):
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9FA0, (100, 1000))
    code_points[:, ::17] = ord("。")
    text = "".join(map(chr, code_points.ravel())) * 8
    encode_one = encoder._encode_one
    sizes = []
    monkeypatch.setattr(
        encoder, "_encode_one", lambda data: sizes.append(len(data)) or encode_one(data)
    )
    assert_encoding_matches_reference(encoder, [text])
    assert max(sizes) < 100_000 and len(text.encode()) > 2_000_000


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 60), max_size=5), st.integers(1, 400)),
        min_size=1,
        max_size=40,
    )
)
def test_token_positions_match_sequential_reference(queues):
    weights = [weight for _, weight in queues]
    rows = [
        (queue, sum(sizes[:n]), size)
        for queue, (sizes, _) in enumerate(queues)
        for n, size in enumerate(sizes)
    ]
    pending = [[] for _ in queues]
    for n, (queue, _, size) in enumerate(rows):
        pending[queue] += [(n, token) for token in range(size)]
    schedule = Schedule.of(list(map(len, pending)), weights, 16)
    stream = reference_deficit_round_robin(pending, weights, 16)

    doc_indices, layout = schedule.pieces(*np.array(rows, np.int64).reshape(-1, 3).T)
    placements = [
        (sequence * 16 + offset + step, (doc_index, start + step))
        for doc_index, start, length, sequence, offset in zip(
            doc_indices, *layout.values()
        )
        for step in range(length)
    ]
    assert sorted(placements) == list(enumerate(stream))
    assert all(layout["length"] > 0) and all(layout["offset"] + layout["length"] <= 16)


def test_packs_each_token_once_and_preserves_source_mixture_per_sequence(
    spark, encoder
):
    rows = [
        document(n, prose(5 + n % 90, n), source=["hot", "hot", "small", None][n % 4])
        for n in range(300)
    ]
    rows += [
        document(400, prose(20_000), source="hot"),
        document(401, "a <|endoftext|> b", source="tiny"),
    ]
    rows += [document(402, None), document(None, ""), rows[0], rows[0]]
    input_df = with_conflicting_columns(documents(spark, rows))
    packed_df = pack_documents(input_df, get_tokenizer_path(), length=256)
    pieces = packed_df.collect()

    by_document = defaultdict(list)
    by_sequence = defaultdict(bytes)
    token_counts = defaultdict(Counter)
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        doc_tokens = by_document[piece.doc_id, piece["copy"]]
        assert (piece.start, 4 * piece.offset) == (
            len(doc_tokens),
            len(by_sequence[piece.sequence_id]),
        )
        doc_tokens += np.frombuffer(piece.ids, "<u4", piece.length).tolist()
        by_sequence[piece.sequence_id] += piece.ids
        token_counts[piece.sequence_id][piece.source] += piece.length
    expected = {
        (row["doc_id"], 0): [*reference_token_ids(encoder.tokenizer, row["text"]), 0]
        for row in rows
    }
    assert by_document == expected | {(0, 1): expected[0, 0], (0, 2): expected[0, 0]}

    totals = sum(token_counts.values(), Counter())
    for sequence in range(len(token_counts) - 1):
        assert token_counts[sequence].total() == 256
        assert all(
            abs(token_counts[sequence][source] - 256 * size / totals.total()) < 6
            for source, size in totals.items()
        )
    sequences = assemble_sequences(packed_df, 256).collect()
    assert {
        row.sequence_id: row.ids[: 4 * row.tokens] for row in sequences
    } == by_sequence
    assert Counter(
        pack_documents(
            input_df.repartition(5), get_tokenizer_path(), length=256
        ).collect()
    ) == Counter(pieces)


@pytest.mark.parametrize("count", [200, 2000])
def test_preserves_proportions_with_many_small_sources(spark, count):
    rows = [
        document(n, prose(5 + n % 31, n), source=f"{n % count:04}") for n in range(2000)
    ]
    pieces = (
        pack_documents(documents(spark, rows), get_tokenizer_path())
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    stream = pieces.source.astype(int).repeat(pieces.length).to_numpy()
    sizes = np.bincount(stream).tolist()
    assert stream.tolist() == reference_deficit_round_robin(
        [[source] * size for source, size in enumerate(sizes)], sizes, 1024
    )
    quanta = 1024 * np.array(sizes) / len(stream)
    for num_sequences in range(1, len(stream) // 1024):
        token_counts = np.bincount(stream[: 1024 * num_sequences], minlength=count)
        assert (
            np.abs(token_counts - num_sequences * quanta) < quanta + 1
        ).all(), "a quantum, and one token of deficit"


def test_explicit_weights_apply_until_a_queue_is_exhausted(spark):
    rows = [document(n, prose(100, n), source="abc"[n % 3]) for n in range(30)]
    pieces = pack_documents(
        documents(spark, rows),
        get_tokenizer_path(),
        length=100,
        weights={"a": 3, "b": 1, "gone": 9},
    )
    token_counts_df = (
        pieces.groupBy("sequence_id")
        .pivot("source", list("abc"))
        .sum("length")
        .na.fill(0)
    )
    actual = [row[1:] for row in collect_sorted_rows(token_counts_df)]
    assert (
        actual[:10] == [(60, 20, 20)] * 10
        and (0, 50, 50) in actual
        and {sum(row) for row in actual[:-1]} == {100}
    )


def test_short_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    pieces = [(0, 1, 2, b"bbbbcccc"), (0, 0, 1, b"aaaa"), (1, 0, 2, b"ddddeeee")]
    df = spark.createDataFrame(
        pieces, "sequence_id long, offset long, length long, ids binary"
    )
    assert collect_sorted_rows(assemble_sequences(df, length=5, pad_id=7)) == [
        (0, b"aaaabbbbcccc" + b"\7\0\0\0" * 2, [0, 1], 3),
        (1, b"ddddeeee", [0], 2),
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(pack_documents(documents(spark, []), get_tokenizer_path()))
        == []
    )
