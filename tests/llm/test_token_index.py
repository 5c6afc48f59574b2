"""Token shard files against the tokenizers library and against plain lists."""

import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from wikiflow.llm.token_index import WaveletMatrix, indexed_documents, pack, unpack

#: Made up for the test: nulls, white space in many forms, special strings, long and repeated texts.
TEXTS = ["", None, "The cat sat.", "a  b   c", " x", "x ", "line\n next\n\n  two", "don't <|endoftext|> stop",
         "é ñ  x  y", "日本 語 かな", "same", "same", "word " * 30_000, "\t \r\n", "a \x1f b 12 34,5"]


def test_matrix_matches_list():
    rng = np.random.default_rng(5)
    for n in (0, 1, 7, 511, 3000):
        ids = rng.integers(0, 40, n).astype(np.uint32)
        _, first, matrix = unpack(pack(np.arange(1), np.array([0, n]), ids, 16))
        assert first.tolist() == [0, n]
        assert matrix.sequence().tolist() == ids.tolist()
        for at in range(0, n, 97):
            assert matrix.access(at) == ids[at]
        for token in (0, 3, 39, 50_000, 70_000):
            where = np.flatnonzero(ids == token)
            assert matrix.count(token) == len(where)
            assert matrix.count(token, n // 3, n // 2) == np.count_nonzero(ids[n // 3:n // 2] == token)
            for nth in {0, len(where) // 2, len(where) - 1} - {-1}:
                assert matrix.select(token, nth) == (where[nth] if nth < len(where) else -1)
            assert matrix.select(token, len(where)) == -1
    assert WaveletMatrix.build(np.zeros(0, np.uint32), 3).sequence().tolist() == []


def test_files_hold_the_library_ids(spark, tmp_path):
    rows = [(i * 3 - 4, t, "clash") for i, t in enumerate(TEXTS)]
    (spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)
     .write.parquet(f"{tmp_path}/documents.parquet"))
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    start, want = 0, []
    for doc_id, text, _ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = indexed_documents(spark, str(tmp_path)).drop("file").orderBy("doc_id").collect()
    assert [tuple(r) for r in got] == want


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert indexed_documents(spark, str(tmp_path)).count() == 0
