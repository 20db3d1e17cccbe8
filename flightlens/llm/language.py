"""Language identification with a bit-sliced Bloom filter of character n-grams.

Every place of the filter holds a mask with one bit per language. The masks at an
n-gram's places, combined by AND, tell all languages that use it, in one lookup.
Per language these bits are counted over a text, corrected for chance hits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlens.llm.shingles import mix
from flightlens.session import checkpoint_dir

#: n-grams span this many characters; those that cross a word's edge hold one blank there.
SIZES = (1, 3, 4)
CHUNK = 1 << 20
UNKNOWN = "und"

_random = np.random.default_rng(41)
_PLACES = _random.integers(0, 2**64, (max(SIZES) + 1, max(SIZES)), dtype=np.uint64) | np.uint64(1)
_HASHES = _random.integers(0, 2**64, 3, dtype=np.uint64)
_letters: np.ndarray | None = None


@dataclass
class LanguageModel:
    """``masks`` has a row of places for every 64 languages, with a bit for each language at each place.

    ``chance`` is how often a language's bit is set at random.
    """

    languages: list[str]
    masks: np.ndarray
    chance: np.ndarray


def _is_letter() -> np.ndarray:
    global _letters
    if _letters is None:
        _letters = np.fromiter((chr(i).isalpha() for i in range(0x110000)), bool, 0x110000)
    return _letters


def ngrams(text: str) -> Iterator[np.ndarray]:
    """Hashes of all n-grams of the whole text, in parts of bounded size."""
    for begin in range(0, len(text), CHUNK):
        part = text[max(begin - 1, 0) : begin + CHUNK + max(SIZES)].lower()
        code = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32)
        letter = np.r_[False, _is_letter()[code], False]
        code = np.where(letter, np.r_[0, code, 0], 0).astype(np.uint64)
        found = []
        for n in SIZES:
            count = len(code) - n + 1
            if count > 0:
                # All but the first and last character are letters; a single one is a letter itself.
                inside = range(1, n - 1) if n > 1 else [0]
                inner = np.logical_and.reduce([letter[i : i + count] for i in inside])
                total = np.full(count, n, np.uint64)
                for i in range(n):
                    total += code[i : i + count] * _PLACES[n, i]
                found.append(mix(total[inner]))
        yield np.concatenate(found)


def _places(grams: np.ndarray, bits: int) -> list[np.ndarray]:
    return [mix(grams ^ h) & np.uint64((1 << bits) - 1) for h in _HASHES]


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each n-gram occurs per language in a batch."""
    for batch in batches:
        frame = batch.to_pandas()
        for language, texts in frame.groupby("lang")["text"]:
            parts = [np.unique(grams, return_counts=True) for text in texts.dropna() for grams in ngrams(text)]
            if parts:
                grams, counts = (np.concatenate(x) for x in zip(*parts, strict=True))
                total = pd.Series(counts.astype(np.int64)).groupby(grams.view(np.int64)).sum()
                yield pa.RecordBatch.from_pydict(
                    {"lang": [language] * len(total), "gram": total.index.to_numpy(), "n": total.to_numpy()}
                )


def sampling_bound(sample: int, rows: int) -> int:
    """The highest 64-bit hash that counts as chosen if about ``sample`` of ``rows`` are to be."""
    return min(sample, rows) * (2**64 - 1) // max(rows, 1) - 2**63


def learn_languages(
    labelled: DataFrame, sample: int = 2000, rarest: float = 2e-5, least_share: float = 0.2, bits: int = 20
) -> LanguageModel:
    """Learn from ``labelled`` (``doc_id``, ``text``, ``lang``) which n-grams each language uses.

    About ``sample`` documents of each language are read, chosen by a hash of their
    id. A language uses an n-gram if that makes up ``rarest`` of its n-grams at least,
    and at least ``least_share`` of the share that it has in any language. So a language
    has at most 1 / ``rarest`` n-grams, whatever the sample, and stray foreign words
    don't count.
    """
    rows = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = sorted((r["lang"], r["count"]) for r in rows.groupBy("lang").count().collect())
    languages = [language for language, _ in sizes]
    masks = np.zeros((-(-len(languages) // 64), 1 << bits), np.uint64)
    filled = np.zeros(len(languages))
    if languages:
        parts = [(name, number, sampling_bound(sample, n)) for number, (name, n) in enumerate(sizes)]
        parts = F.broadcast(labelled.sparkSession.createDataFrame(parts, "lang string, number int, bound long"))
        chosen = rows.join(parts, "lang").where(F.xxhash64("doc_id") <= F.col("bound"))
        counts = chosen.select("text", "lang").mapInArrow(_counted, "lang string, gram long, n long")
        checkpoint_dir(labelled.sparkSession)
        counts = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).checkpoint()
        totals = [(r["lang"], r["n"]) for r in counts.groupBy("lang").agg(F.sum("n").alias("n")).collect()]
        totals = F.broadcast(labelled.sparkSession.createDataFrame(totals, "lang string, total long"))
        used = (
            counts.join(totals, "lang")
            .withColumn("share", F.col("n") / F.col("total"))
            .where(F.col("share") >= rarest)
            .join(parts, "lang")
            .groupBy("gram")
            .agg(F.collect_list(F.struct("number", "share")).alias("of"), F.max("share").alias("most"))
            .select("gram", F.explode("of").alias("of"), "most")
            .where(F.col("of.share") >= least_share * F.col("most"))
            .select("gram", "of.number")
            .toPandas()
        )
        for number, grams in used.groupby("number")["gram"]:
            row, bit = masks[number // 64], np.uint64(number % 64)
            for place in _places(grams.to_numpy(np.int64).view(np.uint64), bits):
                row[place] |= np.uint64(1) << bit
            filled[number] = ((row >> bit) & np.uint64(1)).mean()
    return LanguageModel(languages, masks, filled ** len(_HASHES))


def _predict(model: LanguageModel, text: str | None) -> tuple[str, float]:
    hits, total, bits = np.zeros(len(model.languages)), 0, model.masks.shape[1].bit_length() - 1
    for grams in ngrams(text or "") if model.languages else ():
        a, b, c = _places(grams, bits)
        for first, row in zip(range(0, len(hits), 64), model.masks, strict=True):
            values, counts = np.unique(row[a] & row[b] & row[c], return_counts=True)
            for bit in range(min(64, len(hits) - first)):
                hits[first + bit] += counts[(values >> np.uint64(bit)) & np.uint64(1) == 1].sum()
        total += len(grams)
    if not total:
        return UNKNOWN, 0.0
    real = (hits / total - model.chance) / (1 - model.chance)
    return model.languages[int(real.argmax())], float(np.clip(real.max(), 0, 1))


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the whole ``text`` alone.

    ``score`` is the share of the text's n-grams that the language uses. A text that
    is null or has no letters is ``und`` with score 0, as is any text if no language
    was learned. Equal shares go to the language that sorts first.
    """
    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_predict(model, t) for t in texts], columns=["lang_pred", "score"])

    # So marked, a filter on the result doesn't make Spark predict every text twice.
    found = docs.withColumn("found_language", predict.asNondeterministic()("text"))
    return found.select(*docs.columns, "found_language.*")
