import os
from collections import defaultdict

import numpy as np
import pytest
from tests.llm.samples import ODD, frame, prose
from tokenizers import Tokenizer

from salesmart.llm.packing import Packer, pack_documents
from salesmart.llm.tokens import count_tokens

TEXTS = [*ODD, prose(1, 5000), prose(2, 40).replace(" ", "  "), "a  b   c\x85", "\x1c \x1d x", " '  's 't", "naïve café Ünïcode",
         "https://example.org/a?b=c&d=%20", "x = {'a': 1};\n\n    return  y\n"]


@pytest.fixture(scope="module")
def folder():
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")


@pytest.fixture(scope="module")
def ids(folder):
    tokenizer = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in enumerate(TEXTS)}


def test_counts_equal_the_tokenizer(spark, folder, ids):
    rows = count_tokens(frame(spark, TEXTS), f"{folder}/byte_bpe_50k.json").collect()
    assert {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in rows} == {
        i: (len((t or "").encode()), len(ids[i])) for i, t in enumerate(TEXTS)}
    assert count_tokens(frame(spark, []), f"{folder}/byte_bpe_50k.json").count() == 0


def test_pieces_rebuild_every_document(spark, folder, ids):
    rows = pack_documents(frame(spark, TEXTS).coalesce(2), f"{folder}/byte_bpe_50k.tiktoken").collect()
    texts, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        part = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(part) == r["length"] > 0
        assert r["doc_tokens"] == len(ids[r["doc_id"]]) + 1
        texts[r["doc_id"]].append((r["start"], part))
        windows[r["sequence_id"]].append((r["offset"], r["length"]))
    for i, parts in texts.items():
        whole = []
        for start, part in sorted(parts):
            assert start == len(whole)
            whole += part
        assert whole == [*ids[i], 1]
    assert len(texts) == len(TEXTS)
    short = 0
    for parts in windows.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 2048
        short += at < 2048
    assert short <= 2
    assert pack_documents(frame(spark, []), f"{folder}/byte_bpe_50k.tiktoken").count() == 0


def test_documents_go_where_squares_grow_least():
    packer = Packer(0, 10)
    packer.counts[:] = [0, 0, 3, 1, 0, 0, 2, 1, 0, 0, 0]

    def squares(level, size):
        counts = packer.counts.copy()
        counts[level] -= level > 0
        counts[level + size] += level + size < 10
        return int((counts[1:10] ** 2).sum())

    for size in range(1, 10):
        levels = [h for h in range(11 - size) if h == 0 or packer.counts[h]]
        assert squares(packer.level_for(size), size) == min(squares(h, size) for h in levels)
