"""Pre-token counts and the BPE transducer against the libraries' own results."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from tokenizers import Tokenizer

from wikiflow.llm import bpe_transducer, token_index
from wikiflow.llm.bpe_transducer import SPLIT_PATTERN, BpeTransducer, StreamDecoder, document_round_trips, read_ranks
from wikiflow.llm.piece_counts import document_token_counts
from tests.llm.test_token_index import TEXTS


def more_texts():
    """Made up for the test: random strings over characters that tokenizers treat specially."""
    rng = random.Random(3)
    letters = "aab  eE\n\t'st.,1٣é 　▁日の<s>\U0001f600\x1f\x85\r"
    return [*TEXTS, *("".join(rng.choices(letters, k=rng.randint(1, 40))) for _ in range(400))]


def stored(spark, tmp_path):
    rows = [(i, t, 1) for i, t in enumerate(more_texts())]
    (spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(3)
     .write.parquet(f"{tmp_path}/documents.parquet"))
    return rows


def test_counts_equal_sentencepiece(spark, tmp_path):
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    want = []
    for i, text, _ in stored(spark, tmp_path):
        n = len(model.encode(text or ""))
        want.append((i, len((text or "").encode()), n, n > 4096))
    got = document_token_counts(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_transducer_equals_tiktoken(spark, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = read_ranks(f.read())
    library = tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    want = []
    for i, text, _ in stored(spark, tmp_path):
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        want.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(),
                     hashlib.sha256((text or "").encode()).hexdigest()))
    got = document_round_trips(spark, str(tmp_path)).orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_stream_decoder_waits_for_whole_characters():
    decoder = StreamDecoder({0: b"\xe6\x97", 1: b"\xa5x", 2: b"\xe6"})
    assert [decoder.feed([0]), decoder.feed([1]), decoder.feed([2], final=True)] == ["", "日x", "�"]


def merged(ranks, data):
    """BPE by its definition: join the neighbours of lowest rank, leftmost first, while any can be joined."""
    parts = [data[i:i + 1] for i in range(len(data))]
    while True:
        joins = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not joins:
            return [ranks[p] for p in parts]
        at = min(joins)[1]
        parts[at:at + 2] = [parts[at] + parts[at + 1]]


def test_transducer_with_few_merges():
    machine = BpeTransducer({b"a": 0, b"b": 1, b"ab": 2, b"aa": 3, b"aab": 4, b"ba": 5})
    rng = random.Random(1)
    for _ in range(500):
        data = bytes(rng.choices(b"ab", k=rng.randint(1, 12)))
        assert machine.encode(data) == ([machine.ranks[data]] if data in machine.ranks else merged(machine.ranks, data))


#: Made up for the test: bits that meet at every kind of border between words, marks, spaces and special strings.
BITS = ["a", "The", "é", " ", "  ", "\n", "\t", "'s", "'", ",", ".", "<|endoftext|>", "<|", "endoftext", " ", "　",
        "\u0085", "\x1c", "\x7f", "22", "漢", "—", "Ġ", "▁", "́", "😀", ""]


def test_pieces_give_the_ids_of_whole_texts():
    folder, draw = os.environ["TOKENIZER_DIR"], random.Random(3)
    texts = ["".join(draw.choices(BITS, k=draw.randint(0, 30))) for _ in range(5000)]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as f:
        tokenizer_json = f.read()
    with open(f"{folder}/byte_bpe_50k.tiktoken", "rb") as f:
        ranks_file = f.read()
    whole = Tokenizer.from_str(tokenizer_json).encode_batch(texts, add_special_tokens=False)
    plain = tiktoken.Encoding("bytes", pat_str=bpe_transducer.SPLIT_PATTERN, special_tokens={},
                              mergeable_ranks=bpe_transducer.read_ranks(ranks_file))
    for cache, expected in ((token_index._encoder(tokenizer_json), [e.ids for e in whole]),
                            (bpe_transducer._encoder(ranks_file, bpe_transducer.SPLIT_PATTERN)[0],
                             [plain.encode_ordinary(t) for t in texts])):
        ids, first = cache.ids(pa.array(texts))
        assert [ids[a:b].tolist() for a, b in zip(first[:-1], first[1:])] == expected
