"""Small document tables that tests build, with the odd rows a real corpus has."""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def odd_texts() -> list[str | None]:
    """Invented texts: empty, NULL, repeated, long, white space only, non-Latin, shared lines."""
    r = random.Random(5)
    words = ["bus", "Seat", "route", "นั่ง", "über", "fare", "TRIP", "a", "door"]
    line = lambda n: " ".join(r.choice(words) for _ in range(n))
    shared = ["All rights reserved.", "  Contact US today\t"]
    texts = [None, "", "", " ", "\n", "\n\n", "one", "One", "One ", "é", "É", "x" * 5000]
    for i in range(40):
        lines = [line(r.randint(0, 30)) for _ in range(r.randint(1, 6))]
        if i % 3 == 0:
            lines.insert(r.randint(0, len(lines)), shared[i % 2].upper() if i % 4 == 0 else shared[i % 2])
        texts.append("\n".join(lines))
    texts += [texts[20]] * 12 + [texts[21]] * 2
    texts.append("\n".join(line(20) for _ in range(800)))
    return texts


def frame(spark, texts, ids=None, sources=None):
    rows = [(i, t, "en", s, None if t is None else len(t))
            for i, t, s in zip(ids or range(len(texts)), texts, sources or ["web"] * len(texts))]
    return spark.createDataFrame(rows, SCHEMA)


def written(folder, texts, ids=None, files: int = 1, rows_repeat: bool = False) -> str:
    """The texts as ``documents.parquet`` below a new folder; returns that folder."""
    ids = list(ids or range(len(texts)))
    table = pa.table({"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())})
    target = Path(folder) / "documents.parquet"
    target.mkdir(parents=True)
    step = max(1, -(-len(texts) // files))
    for k in range(0, max(1, len(texts)), step):
        pq.write_table(table.slice(k, step), target / f"part-{k:05d}.parquet")
    return str(folder)
