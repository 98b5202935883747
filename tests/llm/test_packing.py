"""Packed sequences: every token once, no padding, balanced cost, ids as the tokenizer gives them."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from roadstats.llm import packing


def check(lengths, length, pieces):
    own, sequences = defaultdict(list), defaultdict(list)
    for document, start, n, sequence, offset in pieces.tolist():
        own[document].append((start, n))
        sequences[sequence].append((offset, n))
    for parts, sizes in ((own, dict(enumerate(lengths))), (sequences, None)):
        for key, found in parts.items():
            at = 0
            for start, n in sorted(found):
                assert start == at and n > 0
                at += n
            if sizes is None:
                assert at <= length and at & (at - 1) == 0
            else:
                assert at == sizes[key]
    assert set(own) == {i for i, n in enumerate(lengths) if n}


def test_every_token_has_one_place_and_nothing_is_padded():
    draw = random.Random(1)
    for _ in range(200):
        lengths = [draw.choice((1, 2, 63, 64, draw.randrange(1, 400))) for _ in range(draw.randrange(1, 60))]
        check(lengths, 64, packing.pack(np.array(lengths), 64))


def test_costs_are_even():
    draw = np.random.default_rng(2)
    lengths = np.minimum(draw.lognormal(5.5, 1, 4000).astype(np.int64) + 1, 2048)
    pieces = packing.pack(lengths)
    cost = np.zeros(pieces[:, 3].max() + 1)
    np.add.at(cost, pieces[:, 3], pieces[:, 2] + pieces[:, 2] ** 2 / packing.EVEN_COST)
    inside = np.bincount(pieces[:, 3], pieces[:, 2]) == 2048
    in_order = np.bincount(np.cumsum(lengths) // 2048, lengths + lengths ** 2 / packing.EVEN_COST)[:-1]
    assert cost[inside].std() < in_order.std() / 2
    assert len(pieces) < len(lengths) * 1.2


def test_pieces_hold_the_ids_of_their_documents(spark):
    from tokenizers import Tokenizer
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        content = f.read()
    draw = random.Random(3)
    texts = [None, "", "One, two.", "x" * 30] + [" ".join(draw.choices(["river", "stone,", "Éire!", "42", "don't"], k=draw.randrange(900))) for _ in range(40)]
    rows = [(i, t, 5) for i, t in enumerate(texts)] + [(None, "no id", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").repartition(2)
    found = defaultdict(list)
    for r in packing.pack_documents(docs, content, 1, length=256).collect():
        found[r.doc_id].append((r.start, r.length, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
    tokenizer = Tokenizer.from_str(content)
    for i, text, _ in rows:
        want = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert sum((ids for *_, ids in sorted(found[i])), []) == want
        assert all(n == len(ids) and total == len(want) for _, n, total, ids in found[i])
    assert packing.pack_documents(docs.limit(0), content, 1).count() == 0
    with pytest.raises(ValueError):
        packing.pack_documents(docs, content, 1, length=100)
