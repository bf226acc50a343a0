"""Language identification by prediction with partial matching (PPM).

For each language a tree of byte contexts up to three symbols long is counted over all
training texts. A text costs, in each language, the number of bits that the language's tree
needs to code it: a symbol seen after the longest known context takes its share there;
otherwise an escape is paid and the next shorter context is asked, down to equal shares. The
cheapest language wins. The statistics are frozen, so a model holds code lengths: one for every
symbol seen after a context and one for the escape from it, and nothing for what never occurred.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 3
WINDOW = 1 << 20
UNDETERMINED = "und"

# Symbol of each byte: 0 for ASCII other than letters, 1-26 for letters of either
# case, and one for each byte of a longer UTF-8 sequence.
SYMBOLS = bytes([b & 31 if chr(b).isalpha() else 0 for b in range(128)]) + bytes(range(27, 155))
N_SYMBOLS = 155

# Text to learn a language from. More changes its statistics very little, but makes the model grow.
TRAINING_CHARS = 50_000_000


def _windows(texts: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Symbols of the texts in windows of bounded size.

    Gives the joined symbols, where each piece of text starts and ends in the
    list of its (context, symbol) runs, and which text it belongs to. Every
    piece begins with the symbols before it, or blanks at a text's start.
    """
    parts, owners, size = [], [], 0
    for owner, text in enumerate(texts):
        symbols = bytes(ORDER) + text.encode("utf-8", "replace").translate(SYMBOLS)
        for start in range(0, len(symbols) - ORDER, WINDOW):
            parts.append(symbols[start:start + WINDOW + ORDER])
            owners.append(owner)
            size += len(parts[-1])
            if size >= WINDOW:
                yield _joined(parts, owners)
                parts, owners, size = [], [], 0
    if parts:
        yield _joined(parts, owners)


def _joined(parts: list[bytes], owners: list[int]):
    lengths = np.array([len(p) for p in parts])
    ends = np.cumsum(lengths)
    return np.frombuffer(b"".join(parts), np.uint8), ends - lengths, ends - ORDER, np.array(owners)


def _codes(symbols: np.ndarray) -> np.ndarray:
    """Number of each run of ORDER + 1 symbols."""
    n = len(symbols) - ORDER
    code = symbols[:n].astype(np.uint32)
    for i in range(1, ORDER + 1):
        code *= np.uint32(N_SYMBOLS)
        code += symbols[i:n + i]
    return code


def _merged(found: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    runs, at = np.unique(np.concatenate([f[0] for f in found]), return_inverse=True)
    return runs, np.bincount(at, np.concatenate([f[1] for f in found])).astype(np.int64)


def _count_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    found: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            own = found.setdefault(lang, [])
            for symbols, _, ends, _ in _windows(texts.to_list()):
                inner = np.ones(len(symbols) - ORDER, bool)
                inner[(ends[:-1, None] + np.arange(ORDER)).ravel()] = False
                own.append(np.unique(_codes(symbols)[inner], return_counts=True))
                if len(own) > 16:
                    own[:] = [_merged(own)]
    for lang, own in found.items():
        if own:
            runs, n = _merged(own)
            yield pd.DataFrame({"lang": lang, "run": runs.astype(np.int64), "n": n})


def _find(codes: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``codes`` are in the sorted array ``among``, and the places of those."""
    at = np.minimum(np.searchsorted(among, codes), len(among) - 1)
    found = among[at] == codes
    return found, at[found]


class ContextTree:
    """The code lengths in bits of one language, as sorted arrays for each length of context.

    ``levels`` holds, from no context to the longest: the runs seen (context and symbol) with the bits
    of their last symbol, and the contexts seen with the bits of the escape from them.
    """

    def __init__(self, runs: np.ndarray, n: np.ndarray):
        self.levels = []
        for order in range(ORDER + 1):
            seen, count = _merged([(runs % N_SYMBOLS ** (order + 1), n)])
            contexts, first = np.unique(seen // N_SYMBOLS, return_index=True)
            distinct = np.diff(first, append=len(seen))
            total = np.add.reduceat(count, first) + distinct
            self.levels.append((seen.astype(np.uint32),
                                np.log2(np.repeat(total, distinct) / count).astype(np.float32),
                                contexts.astype(np.uint32),
                                np.log2(total / distinct).astype(np.float32)))

    def bits(self, codes: np.ndarray) -> np.ndarray:
        """Bits that the last symbol of each run of ORDER + 1 symbols takes after the others."""
        bits, left = np.zeros(len(codes)), np.arange(len(codes))
        for order in range(ORDER, -1, -1):
            runs, own, contexts, escape = self.levels[order]
            code = codes[left] % np.uint32(N_SYMBOLS ** (order + 1))
            found, at = _find(code, runs)
            bits[left[found]] += own[at]
            left, code = left[~found], code[~found]
            known, at = _find(code // np.uint32(N_SYMBOLS), contexts)
            bits[left[known]] += escape[at]
        bits[left] += np.log2(N_SYMBOLS)
        return bits


@dataclass(frozen=True)
class LanguageModel:
    """The context tree of each language; its size follows the runs that occur in the training texts."""

    languages: list[str]
    trees: list[ContextTree]
    n_symbols: int = N_SYMBOLS

    def cost(self, texts: list[str]) -> np.ndarray:
        """Bits that each text (row) takes in each language (column)."""
        total = np.zeros((len(texts), len(self.trees)))
        for symbols, starts, ends, owners in _windows(texts):
            codes, at = np.unique(_codes(symbols), return_inverse=True)
            for column, tree in enumerate(self.trees):
                upto = np.concatenate(([0.0], np.cumsum(tree.bits(codes)[at])))
                np.add.at(total[:, column], owners, upto[ends] - upto[starts])
        return total


def learn_languages(docs: DataFrame, chars: int = TRAINING_CHARS) -> LanguageModel:
    """Context trees of every language in ``docs`` (``text``, ``lang``); null values teach nothing.

    Runs of symbols are counted over whole texts on the executors. Of a language with more
    than ``chars`` characters, so many texts are learned from that they hold about that much,
    chosen by a hash of the text. That bounds the model, which goes to every task.
    """
    docs = docs.select("lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    share = docs.groupBy("lang").agg((chars / (1 + F.sum(F.length("text")))).alias("share"))
    place = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / (1 << 30)
    runs = (docs.join(F.broadcast(share), "lang").where(place < F.col("share")).select("lang", "text")
            .mapInPandas(_count_runs, "lang string, run long, n long")
            .groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    found = {lang: ContextTree(own["run"].to_numpy(), own["n"].to_numpy())
             for lang, own in runs.groupby("lang")}
    return LanguageModel(list(found), list(found.values()))


def predict_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, from the column ``text`` alone.

    The score is the winner's share of the probability, as the code lengths
    state it, among all languages. A null text, one without a letter, or a
    model that has learned nothing gives ``und`` and 0. Equal costs go to the
    language that sorts first. Columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    keep = [f for f in docs.schema.fields if f.name not in ("lang_pred", "score")]

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shared.value
        lettered = np.array([t is not None and any(map(str.isalpha, t)) for t in texts], bool)
        result = pd.DataFrame({"lang_pred": UNDETERMINED, "score": np.zeros(len(texts))})
        if known.languages and lettered.any():
            cost = known.cost(texts[lettered].to_list())
            best = cost.argmin(axis=1)
            odds = np.exp2(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            result.loc[lettered, "lang_pred"] = np.array(known.languages, object)[best]
            result.loc[lettered, "score"] = 1 / odds
        return result

    found = docs.select(*[f.name for f in keep], predict("text").alias("_found"))
    return found.select(*[f.name for f in keep], "_found.*")
