import os
import zlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sessionflow.llm import token_store
from sessionflow.llm.tokens import ChunkEncoder
from tests.llm.corpus import documents, rows


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.one_of(st.integers(0, 3), st.integers(0, 60000), st.integers(0, 2**64 - 1)), max_size=300), max_size=5))
def test_coding_is_a_round_trip(sequences):
    lengths = np.array([len(s) for s in sequences], np.int64)
    ids = np.array([i for s in sequences for i in s], np.uint64)
    words, block_words, first_block = token_store.encode(ids, lengths)
    sizes = [min(128, n - a) for n in lengths for a in range(0, n, 128)]
    assert first_block[-1] == len(sizes)
    assert token_store.decode(words, block_words, np.array(sizes, np.int64)).tolist() == ids.tolist()


def test_chunks_encode_as_whole_texts():
    texts = ["", "  a", "a  b", "a\n\nb", "a \n b", "a\t \tb", "it's we'll\n", "é ́x", "a\x1cb c", "a\xa0b \xa0 c",
             "<|endoftext|> x", "x.,! y!! z?", ".", "s. 5. .5", *[r[1] or "" for r in rows()]]
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        encoder = ChunkEncoder(os.path.join(os.environ["TOKENIZER_DIR"], name))
        want = encoder.tokenizer.encode_batch(texts, add_special_tokens=False)
        for _ in range(2):
            assert [np.frombuffer(x, "<u4").tolist() for x in encoder.encode(texts)] == [x.ids for x in want]


def test_files_give_back_every_document(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain, start = Tokenizer.from_file(path), 0
    token_store.write_tokens(documents(spark), str(tmp_path / "tokens"), path)
    got = {r.doc_id: r for r in token_store.read_tokens(spark, str(tmp_path / "tokens")).collect()}
    for doc_id, text, *_ in rows():
        ids = np.array(plain.encode(text or "", add_special_tokens=False).ids + [2], "<u4").tobytes()
        row = got[doc_id]
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert len(got) == len(rows())


def test_no_documents(spark, tmp_path):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_store.write_tokens(documents(spark, []), str(tmp_path / "tokens"), path)
    assert token_store.read_tokens(spark, str(tmp_path / "tokens")).count() == 0
