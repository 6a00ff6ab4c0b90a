import hashlib
import os
from collections import Counter

import numpy as np
import pytest

from vitrina.llm import bpe, token_files
from vitrina.llm.common import tokenizer_file


@pytest.fixture(scope="module")
def ranks():
    return tokenizer_file("byte_bpe_multi_50k.tiktoken")


def test_chunked_encoding_equals_that_of_whole_texts(docs, rows, ranks, no_docs):
    coder = bpe.encoding(ranks)
    expected = Counter((d, tuple(coder.encode_ordinary(t or ""))) for d, t in rows)
    for chunk, overlap in ((32_768, 1_024), (500, 40)):
        assert Counter((r.doc_id, tuple(r.ids)) for r in bpe.encode(docs, ranks, chunk, overlap).collect()) == expected
    assert bpe.encode(no_docs, ranks).collect() == []


def test_decoding_gives_the_bytes_back(docs, rows, ranks):
    found = bpe.decode(bpe.encode(docs, ranks), ranks).collect()
    assert Counter((r.doc_id, bytes(r.decoded)) for r in found) == Counter((d, (t or "").encode()) for d, t in rows)


def test_token_files_hold_the_ids_in_order(spark, docs, rows, no_docs):
    from tokenizers import Tokenizer

    vocabulary = tokenizer_file("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_str(vocabulary.decode())
    index = token_files.write_token_files(docs, vocabulary, token_files.new_folder(docs), 2, length=64, rows=4)
    read = token_files.map_documents(index, "digest", "string", lambda ids: hashlib.md5(ids.astype("<u4").tobytes()).hexdigest())
    found = sorted(token_files.with_starts(read).collect(), key=lambda r: r["start"])
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    at = 0
    for row, (doc, text) in zip(found, ordered, strict=True):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        assert (row.doc_id, row.start, row.n_tokens) == (doc, at, len(ids))
        assert row.digest == hashlib.md5(np.array(ids, "<u4").tobytes()).hexdigest()
        at += len(ids)
    file = token_files.SequenceFile(found[0].file)
    ids, mask = file.sequence(1)
    assert len(ids) == len(mask) == 64 and mask.all() and (ids == file.ids(64, 64)).all()
    assert not ids.flags.owndata  # a view of the mapped file
    assert token_files.write_token_files(no_docs, vocabulary, token_files.new_folder(docs)).collect() == []


@pytest.mark.parametrize("text", ["", " ", "a  b", "don't  'll x\t\ty", " \n\n ", "q \0 \0r", "!\x1c z", "<|endoftext|> a", "日本 です\r\n x", "\u00a0  \u00a0 b"])
def test_word_by_word_encoding_of_odd_white_space(text):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), "rb") as f:
        vocabulary = f.read()
    whole = Tokenizer.from_str(vocabulary.decode())
    whole.encode_special_tokens = True
    assert token_files.encoder_of(vocabulary).encode(text).tolist() == whole.encode(text, add_special_tokens=False).ids
