"""Language identification with string kernels.

The kernel of two texts is the share of character n-grams, up to three characters long, that occur in
both: the blended spectrum, by presence.  A sample of landmark texts spans the kernel's space (the
Nyström method), and ridge regression separates each language from the rest in it.  Texts are scored in
batches by matrix products with the landmarks.

Whole texts are read.  Null texts and texts without a letter get ``und``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeyard.llm.folds import held_out
from tradeyard.llm.storage import read

UNKNOWN = "und"
#: Codes for characters: 0 for all that are no letters, 1 for rare letters, one each for the others.
CODES = 64
GRAMS = CODES**3 + CODES**2 + CODES
BATCH = 256


def letter_codes(texts: list[str]) -> np.ndarray:
    """The code of every character: capitals share that of their small letter."""
    codes = np.zeros(0x110000, np.uint8)
    letters = [c for c in range(0x30000) if chr(c).isalpha()]
    codes[letters] = 1
    counts = np.zeros(0x110000, np.int64)
    for text in texts:
        np.add.at(counts, np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32), 1)
    common = [c for c in np.argsort(-counts, kind="stable")[: 4 * CODES] if counts[c] and codes[c]][: CODES - 2]
    codes[common] = np.arange(2, 2 + len(common))
    for c in letters:
        small = chr(c).lower()
        if len(small) == 1 and small != chr(c):
            codes[c] = codes[ord(small)]
    return codes


class Languages:
    """One-versus-rest kernel ridge regression over landmark texts."""

    def __init__(self, texts: list[str], names: list[str], landmarks: int, ridge: float = 1e-3):
        self.names = sorted(set(names))
        self.codes = letter_codes(texts)
        chosen = np.linspace(0, len(texts) - 1, min(landmarks, len(texts))).astype(int)
        spectra = np.zeros((len(chosen), GRAMS), bool)
        self.landmark_sizes = np.maximum([self.mark(texts[k], row) for k, row in zip(chosen, spectra, strict=True)], 1)
        self.grams = np.flatnonzero(spectra.sum(axis=0) > 1)  # those of one landmark alone say little
        self.landmarks = spectra[:, self.grams]
        kernel = self.kernel(*self.presence(texts))
        values, vectors = np.linalg.eigh((kernel[chosen] + kernel[chosen].T) / 2)
        kept = values > 1e-6 * values.max()
        root = vectors[:, kept] / np.sqrt(values[kept])
        space = np.hstack([kernel @ root, np.ones((len(texts), 1))])
        is_name = np.array(names)[:, None] == np.array(self.names)
        weights = np.linalg.solve(space.T @ space + ridge * len(texts) * np.eye(space.shape[1]) / space.shape[1], space.T @ is_name)
        self.weights, self.offset = root @ weights[:-1], weights[-1]

    def mark(self, text: str, row: np.ndarray) -> int:
        """Marks in ``row`` which n-grams ``text`` has, and returns how many; -1 without a letter."""
        code = self.codes[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)].astype(np.int32)
        if not code.any():
            return -1
        code = np.concatenate([[0], code, [0]])
        pairs = code[:-1] * CODES + code[1:]
        row[pairs[:-1] * CODES + code[2:]] = True
        row[CODES**3 + pairs] = True
        row[CODES**3 + CODES**2 + code] = True
        return int(np.count_nonzero(row))

    def kernel(self, seen: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        shared = seen @ self.landmarks.T.astype(np.float32)
        return shared / np.sqrt(np.outer(np.maximum(sizes, 1), self.landmark_sizes))

    def presence(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Which of the landmarks' n-grams each text has, and how many n-grams it has in all."""
        seen, sizes, row = np.zeros((len(texts), len(self.grams)), np.float32), np.full(len(texts), -1), np.zeros(GRAMS, bool)
        for k, text in enumerate(texts):
            if text:
                sizes[k] = self.mark(text, row)
                seen[k] = row[self.grams]
                row[:] = False
        return seen, sizes

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        seen, sizes = self.presence(texts)
        scores = self.kernel(seen, sizes) @ self.weights + self.offset
        names = [self.names[best] if size > 0 else UNKNOWN for best, size in zip(scores.argmax(axis=1), sizes, strict=True)]
        return names, np.where(sizes > 0, np.clip(scores.max(axis=1), 0, 1), 0.0)


def learn_languages(docs: DataFrame, per_language: int = 600, most_rows: int = 3000, landmarks: int = 200) -> Languages | None:
    """A model from about ``per_language`` documents of each language, ``most_rows`` in all.

    The sample is drawn by a hash of the id, at a rate that follows each language's count, from documents
    that are not held out, so it doesn't depend on how they are laid out in files.  Of more languages than
    a tenth of ``most_rows``, the most frequent are learnt.  None if there is no labelled document.
    """
    labelled = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(most_rows // 10).collect()
    if not counts:
        return None
    wanted = min(per_language, most_rows // len(counts))
    rate = F.create_map(*[F.lit(x) for row in counts for x in (row["lang"], min(1.0, wanted / row["count"]))])
    drawn = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < rate[F.col("lang")] * (1 << 30)
    sample = labelled.where(drawn).select("lang", "text", F.xxhash64("doc_id", F.lit(1)).alias("order")).orderBy("order", "text").limit(most_rows).toPandas()
    return Languages(sample["text"].tolist(), sample["lang"].tolist(), landmarks)


def predict_languages(docs: DataFrame, model: Languages | None) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document."""
    if model is None:
        return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = [model.predict(texts.iloc[k : k + BATCH].tolist()) for k in range(0, len(texts), BATCH)]
            yield pd.DataFrame({"lang_pred": [x for names, _ in parts for x in names], "score": np.concatenate([s for _, s in parts] or [np.zeros(0)])})

    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), predict.asNondeterministic()("text").alias("found")).select("doc_id", "held_out", "found.*")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = read(spark, tables_dir, "documents")
    return predict_languages(docs, learn_languages(docs))
