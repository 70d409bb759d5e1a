"""Language identification with a small bidirectional recurrent network over bytes.

A gated recurrent network reads each run of letters byte by byte, forwards and
backwards, and gives every byte position a probability per language.  A
document's probabilities are the mean over all its positions.  The state
starts afresh at each run, so equal runs get equal results and are computed
once per batch of documents, however often they occur.

The network is trained in numpy by backpropagation through time.  It learns
from the letter runs of at most ``TRAINING_DOCUMENTS`` labelled documents per
language, so that rare languages are learned too, and at most ``TRAINING_RUNS``
distinct runs of them; both bounds are independent of the corpus.  Every document
is then labelled from its whole text.

A NULL text, or one without a letter, is ``und`` with score 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .splits import held_out

TRAINING_DOCUMENTS = 1000
TRAINING_RUNS = 200_000
SAMPLE_PARTS = 256
UNDETERMINED = "und"

LONGEST_RUN = 32
HIDDEN = 12
EMBEDDING = 8

_RUNS = re.compile(r"[^\W\d_]+")
_NO_LETTER = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256))
_CHARS_AT_ONCE = 2_000_000
_TOKENS_KEPT = 200_000


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


@dataclass
class ByteTagger:
    """Bidirectional GRU: byte embedding, one cell per direction, a linear layer over both states.

    ``weights`` holds ``embed`` (256, e), ``out`` (2h, languages), ``bias`` and, for
    direction d in 0 and 1, ``in{d}`` (e, 3h), ``rec{d}`` (h, 3h), ``b{d}`` and ``c{d}`` (3h).
    Gates lie side by side: update, reset, candidate.
    """

    languages: list[str]
    weights: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, languages: list[str], rng: np.random.Generator) -> ByteTagger:
        def normal(*shape: int) -> np.ndarray:
            return (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)

        w = {"embed": rng.standard_normal((256, EMBEDDING)).astype(np.float32)}
        for d in (0, 1):
            w |= {f"in{d}": normal(EMBEDDING, 3 * HIDDEN), f"rec{d}": normal(HIDDEN, 3 * HIDDEN)}
            w |= {f"{b}{d}": np.zeros(3 * HIDDEN, np.float32) for b in "bc"}
        w |= {"out": normal(2 * HIDDEN, len(languages)), "bias": np.zeros(len(languages), np.float32)}
        return cls(languages, w)

    def _run(self, codes: np.ndarray, d: int, trace: list | None = None) -> np.ndarray:
        """States (length, rows, h) of direction ``d`` over ``codes`` (rows, length), in text order."""
        w, h3 = self.weights, 2 * HIDDEN
        inputs = (w["embed"] @ w[f"in{d}"] + w[f"b{d}"])[codes.T]
        steps = range(len(inputs))[:: -1 if d else 1]
        state = np.zeros((len(codes), HIDDEN), np.float32)
        states = np.empty((len(inputs), len(codes), HIDDEN), np.float32)
        for t in steps:
            rec = state @ w[f"rec{d}"] + w[f"c{d}"]
            gates = _sigmoid(inputs[t, :, :h3] + rec[:, :h3])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            candidate = np.tanh(inputs[t, :, h3:] + reset * rec[:, h3:])
            if trace is not None:
                trace.append((t, state, update, reset, candidate, rec[:, h3:]))
            state = candidate + update * (state - candidate)
            states[t] = state
        return states

    def positions(self, codes: np.ndarray) -> np.ndarray:
        """Language probabilities (length, rows, languages) of every byte of ``codes`` (rows, length)."""
        both = np.concatenate([self._run(codes, 0), self._run(codes, 1)], axis=2)
        return _softmax(both @ self.weights["out"] + self.weights["bias"])

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> tuple[float, dict[str, np.ndarray]]:
        """Mean cross entropy over all positions and its gradient, by backpropagation through time."""
        w, h3 = self.weights, 2 * HIDDEN
        traces: list[list] = [[], []]
        both = np.concatenate([self._run(codes, d, traces[d]) for d in (0, 1)], axis=2)
        p = _softmax(both @ w["out"] + w["bias"])
        rows = np.arange(len(codes))
        loss = float(-np.log(p[:, rows, labels] + 1e-9).mean())
        p[:, rows, labels] -= 1
        p /= p.shape[0] * p.shape[1]
        g = {k: np.zeros_like(v) for k, v in w.items()}
        g["out"] = np.einsum("tbh,tbc->hc", both, p)
        g["bias"] = p.sum(axis=(0, 1))
        to_states = p @ w["out"].T
        for d in (0, 1):
            carried = np.zeros((len(codes), HIDDEN), np.float32)
            for t, before, update, reset, candidate, rec in reversed(traces[d]):
                total = carried + to_states[t, :, d * HIDDEN : (d + 1) * HIDDEN]
                pre_n = total * (1 - update) * (1 - candidate**2)
                pre_z = total * (before - candidate) * update * (1 - update)
                pre_r = pre_n * rec * reset * (1 - reset)
                to_in = np.concatenate([pre_z, pre_r, pre_n], axis=1)
                to_rec = np.concatenate([to_in[:, :h3], pre_n * reset], axis=1)
                seen = w["embed"][codes[:, t]]
                g[f"in{d}"] += seen.T @ to_in
                g[f"b{d}"] += to_in.sum(axis=0)
                g[f"rec{d}"] += before.T @ to_rec
                g[f"c{d}"] += to_rec.sum(axis=0)
                np.add.at(g["embed"], codes[:, t], to_in @ w[f"in{d}"].T)
                carried = total * update + to_rec @ w[f"rec{d}"].T
        return loss, g


def _tokens(text: str | None) -> list[bytes]:
    """Lower-cased text cut at every ASCII character that is no letter, as UTF-8."""
    return (text or "").lower().encode("utf-8", "replace").translate(_NO_LETTER).split()


def _pieces(run: str) -> list[bytes]:
    """UTF-8 bytes of a run, in pieces of at most ``LONGEST_RUN``."""
    raw = run.encode("utf-8", "replace")
    return [raw[i : i + LONGEST_RUN] for i in range(0, len(raw), LONGEST_RUN)]


def _letters(token: bytes) -> list[bytes]:
    """Pieces of the letter runs of a token, which may still hold signs beyond ASCII."""
    text = token.decode("utf-8")
    if text.isalpha() and len(token) <= LONGEST_RUN:
        return [token]
    return [piece for run in _RUNS.findall(text) if any(map(str.isalpha, run)) for piece in _pieces(run)]


def _codes(pieces: list[bytes]) -> np.ndarray:
    """Equally long pieces as a matrix of byte values."""
    return np.frombuffer(b"".join(pieces), np.uint8).reshape(len(pieces), -1)


def train(
    runs: list[str], labels: list[str], counts: list[int], steps: int = 2500, batch: int = 256, seed: int = 7
) -> ByteTagger:
    """Fit a tagger to letter runs with their language and number of occurrences, using Adam.

    Batches hold pieces of one length, so no position is padding.  Frequent runs
    are drawn more often, by the square root of their count.  Without any runs, the
    tagger knows ``UNDETERMINED`` only.
    """
    languages = sorted(set(labels))
    rng = np.random.default_rng(seed)
    if not languages:
        return ByteTagger.fresh([UNDETERMINED], rng)
    by_length: dict[int, list[tuple[bytes, int, float]]] = {}
    for run, label, count in zip(runs, labels, counts):
        for piece in _pieces(run):
            by_length.setdefault(len(piece), []).append((piece, languages.index(label), count**0.5))
    groups = []
    for rows in by_length.values():
        pieces, y, weight = zip(*rows)
        groups.append((_codes(list(pieces)), np.array(y), np.cumsum(weight)))
    share = np.array([weight[-1] for _, _, weight in groups])
    model = ByteTagger.fresh(languages, rng)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    for step in range(1, steps + 1):
        codes, y, weight = groups[rng.choice(len(groups), p=share / share.sum())]
        pick = np.minimum(np.searchsorted(weight, rng.random(batch) * weight[-1]), len(y) - 1)
        _, gradient = model.gradients(codes[pick], y[pick])
        rate = 0.01 * (1 - step / (steps + 1))
        for k, g in gradient.items():
            g = np.clip(g, -1, 1)
            first[k] = 0.9 * first[k] + 0.1 * g
            second[k] = 0.99 * second[k] + 0.01 * g * g
            ahead = first[k] / (1 - 0.9**step) / (np.sqrt(second[k] / (1 - 0.99**step)) + 1e-7)
            model.weights[k] = (model.weights[k] - rate * ahead).astype(np.float32)
    return model


class DocumentPooler:
    """Pools position probabilities of whole texts; remembers a bounded number of tokens."""

    def __init__(self, model: ByteTagger):
        self.model = model
        self._known: dict[bytes, int] = {}
        self._sums = np.zeros((0, len(model.languages) + 1), np.float32)

    def _learn(self, tokens: set[bytes]) -> None:
        """Compute the summed probabilities and the number of positions of new tokens."""
        if len(self._known) > _TOKENS_KEPT:
            self._known, self._sums = {}, self._sums[:0]
        new = [t for t in tokens if t not in self._known]
        sums = np.zeros((len(new), self._sums.shape[1]), np.float32)
        pieces: list[list[bytes]] = [[] for _ in range(LONGEST_RUN + 1)]
        owners: list[list[int]] = [[] for _ in range(LONGEST_RUN + 1)]
        for i, token in enumerate(new):
            for piece in _letters(token):
                pieces[len(piece)].append(piece)
                owners[len(piece)].append(i)
        for length, equal in enumerate(pieces):
            for k in range(0, len(equal), 2048):
                p = self.model.positions(_codes(equal[k : k + 2048])).sum(axis=0)
                owner = np.array(owners[length][k : k + 2048])
                np.add.at(sums, owner, np.hstack([p, np.full((len(p), 1), length, np.float32)]))
        self._known.update(zip(new, range(len(self._sums), len(self._sums) + len(new))))
        self._sums = np.concatenate([self._sums, sums])

    def label(self, texts: list[str | None]) -> list[tuple[str, float]]:
        """(language, probability) of each text."""
        found, i = [], 0
        while i < len(texts):
            chunk, size = [], 0
            while i < len(texts) and size < _CHARS_AT_ONCE:
                chunk.append(_tokens(texts[i]))
                size += len(texts[i] or "")
                i += 1
            self._learn(set().union(*chunk))
            for tokens in chunk:
                rows = np.fromiter(map(self._known.__getitem__, tokens), np.int64, len(tokens))
                *p, positions = self._sums[rows].sum(axis=0, dtype=np.float64)
                if not positions:
                    found.append((UNDETERMINED, 0.0))
                    continue
                best = int(np.argmax(p))
                found.append((self.model.languages[best], min(float(p[best] / positions), 1.0)))
        return found


def fit(docs: DataFrame, documents: int = TRAINING_DOCUMENTS, runs: int = TRAINING_RUNS) -> ByteTagger:
    """Train on up to ``documents`` rows per language of ``docs`` (doc_id, text, lang) that are not held out.

    The rows are those whose ids have the smallest hashes, the same at every run.
    They are chosen per part of a language first, so that no task sees all of it.
    """
    mixed = F.xxhash64(F.col("doc_id"))
    sample = (
        docs.filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", "lang", mixed.alias("mixed"), F.pmod(mixed, F.lit(SAMPLE_PARTS)).alias("part"))
        .withColumn("place", F.row_number().over(Window.partitionBy("lang", "part").orderBy("mixed", "doc_id")))
        .filter(F.col("place") <= documents)
        .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("mixed", "doc_id")))
        .filter(F.col("place") <= documents)
        .select("doc_id", "lang")
        .distinct()
    )
    words = F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)")))
    counted = (
        docs.select("doc_id", "lang", "text")
        .join(F.broadcast(sample), ["doc_id", "lang"])
        .select("lang", words.alias("run"))
        .groupBy("lang", "run")
        .count()
        .orderBy(F.xxhash64("run"), "run", "lang")
        .limit(runs)
        .toPandas()
    )
    return train(counted["run"].tolist(), counted["lang"].tolist(), counted["count"].tolist())


def language_of(model: ByteTagger, text: Column) -> Column:
    """Struct (lang_pred, score) of a text column."""

    @F.pandas_udf("lang_pred string, score double")
    def label(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        pooler = DocumentPooler(model)
        for texts in batches:
            yield pd.DataFrame(pooler.label(texts.tolist()), columns=["lang_pred", "score"])

    return label(text)


def label_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document.

    One row per row of ``documents``: doc_id, held_out, lang_pred, score.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(docs)
    return docs.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(model, F.col("text")).alias("found")
    ).select("doc_id", "held_out", "found.lang_pred", "found.score")
