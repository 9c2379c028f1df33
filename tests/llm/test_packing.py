import os
import zlib

import numpy as np
from tokenizers import Tokenizer

from saleslens.llm.packing import Capacities, default_vocabulary, pack, pack_documents, plan_sequences
from tests.llm.rows import documents, prose


def check_sequences(rows, limit):
    """Pieces of a sequence follow each other from 0 without gaps, within the limit."""
    ends = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values(), default=0) <= limit
    return len(ends)


def test_ids_and_sequences(spark, sf001):
    rows = pack_documents(spark, sf001).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    total = 0
    for doc_id, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        own = sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.piece)
        cuts = range(0, len(ids), 4096)
        assert [(r.piece, r.start, r.length, r.ids_crc32) for r in own] == [
            (k, at, len(ids[at:at + 4096]), zlib.crc32(ids[at:at + 4096].tobytes())) for k, at in enumerate(cuts)]
        total += len(ids)
    assert check_sequences(rows, 4096) <= -(-total // 4096) + 1


def test_odd_texts(spark):
    odd = [None, "", "  \n", "İstanbul ΣΑΣ. don't we'll <|endoftext|> a b\x1cc été, 12,5.", "ﬁn ªº ǅ ßẞ...",
           prose(3, 9000), "same", "same"]
    docs = documents(spark, [(i if i != 1 else None, t, None) for i, t in enumerate(odd)] + [(6, "same", None)], extra=True)
    rows = pack(docs, default_vocabulary(), with_ids=True).collect()
    tokenizer = Tokenizer.from_file(default_vocabulary())
    for i in (0, 2, 3, 4, 5, 7):
        own = b"".join(bytes(r.ids) for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece))
        assert list(np.frombuffer(own, "<u4")) == tokenizer.encode(odd[i] or "", add_special_tokens=False).ids + [1]
    assert sum(r.doc_id == 6 for r in rows) == 2 and sum(r.doc_id is None for r in rows) == 1
    check_sequences(rows, 4096)
    assert pack(docs.limit(0), default_vocabulary()).count() == 0


def test_every_capacity_holds():
    for by in ("norm", "dot"):
        limits = Capacities(tokens=100, documents=3, attention=5000, weights=(1, 1, 1))
        plan = plan_sequences({70: 5, 40: 30, 10: 50, 1: 40}, limits, by)
        held = {}
        for p in plan.itertuples():
            for k in range(p.n):
                held.setdefault(p.sequence + k, []).append((p.offset, p.length))
        assert sum(map(len, held.values())) == 125
        for pieces in held.values():
            assert sum(n for _, n in pieces) <= 100 and len(pieces) <= 3 and sum(n * n for _, n in pieces) <= 5000
            at = 0
            for offset, n in sorted(pieces):
                assert offset == at
                at += n


def test_vocabulary_comes_from_the_environment():
    assert default_vocabulary().startswith(os.environ["TOKENIZER_DIR"])
