import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from seatwise.llm.packing import WindowPlan, nonnegative_least_squares, pack_documents
from tests.llm.corpus import frame, odd_texts

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_least_squares_is_nonnegative_and_optimal():
    r = np.random.default_rng(4)
    for _ in range(20):
        a, b = r.random((12, 30)), r.random(12) * 10 - 2
        x = nonnegative_least_squares(a, b)
        gain = a.T @ (b - a @ x)
        assert (x >= 0).all() and gain.max() < 1e-4 and np.abs(gain[x > 0]).max(initial=0) < 1e-4


def test_plan_places_every_piece_once_with_little_padding():
    r = np.random.default_rng(5)
    for lengths in (r.lognormal(6.5, 1, 20000), r.lognormal(4, 1, 20000), np.full(7, 3000)):
        counts = np.bincount(np.clip(lengths.astype(int), 1, 4096), minlength=4097)
        plan = WindowPlan(counts)
        length = np.repeat(np.arange(4097), counts)
        window = plan.window_of(length, np.concatenate([np.arange(n) for n in counts]))
        filled = np.bincount(window, length, plan.windows)
        assert filled.max() <= 4096 and filled.min() > 0
        if len(lengths) > 100:
            assert filled.mean() > 0.99 * 4096


def test_sequences_give_back_every_token(spark):
    texts = odd_texts() + ["I'm    sure it's 42,000\r\nbaht\x0b!", "ÉTÉ, Ötzi's... ΟΔΟΣ; a7! $$$",
                           "he'll.　x́, DON'T 's, x|y| é. <|endoftext|>, İstanbul!",
                           "\u0986\u09b7\u09be\u09df, \u09aa\u09be\u09b9\u09be\u09dc. \u0917\u095c! AL\u0130, \u0130."]
    model = Tokenizer.from_file(TOKENIZER)
    docs = frame(spark, texts).selectExpr("*", "1 AS length", "2 AS task", "3 AS start")
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, TOKENIZER, window=256).collect():
        pieces[r["doc_id"]].append(r)
        sequences[r["sequence_id"]].append(r)
    for i, text in enumerate(texts):
        ids = model.encode(text or "", add_special_tokens=False).ids + [2]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r["start"]):
            part = np.array(ids[at:at + r["length"]], "<u4").tobytes()
            assert (r["start"], r["ids_crc32"], r["doc_tokens"]) == (at, zlib.crc32(part), len(ids))
            at += r["length"]
        assert at == len(ids)
    for rows in sequences.values():
        at = 0
        for r in sorted(rows, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= 256


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = frame(spark, ["a b", "a b", None], [1, 1, None])
    assert sorted(r["length"] for r in pack_documents(docs, TOKENIZER).collect()) == [1, 3, 3]
    assert pack_documents(docs.limit(0), TOKENIZER).count() == 0
