"""Toxicity by a subsequence string kernel: finds insults with gaps and inserted characters.

The kernel of two words sums over all subsequences of ``ORDER`` characters that they
share; each gap costs a factor ``DECAY`` per character. So ``i.d-i*o.t`` stays close to ``idiot``.
Words are compared with a few landmark words only (Nyström): the kernel matrix of the
landmarks turns these similarities into features in which a linear support vector
machine works like one with the full kernel.

Labels are known for whole texts. Words that toxic texts hold more often than chance explains serve as
examples of insults, also in made-up misspellings, and the words of clean texts as counterexamples. The
machine then judges every word of every text. Its answers are calibrated to chances on labelled
texts that it was not fitted to; a text is toxic if any of its words is an insult.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER, DECAY = 3, 0.7
#: Longer words are scored in overlapping pieces of this length.
PIECE = 22
#: Letters set apart by single spaces are read as one word.
SPACED = re.compile(r"(?<!\S)\w(?: \w){2,}(?!\S)")
EDGES = "".join(map(chr, range(33, 48))) + ":;<=>?@[\\]^_`{|}~«»“”„’…"
#: Stands before and behind a word, so that the kernel tells its ends from its middle.
EDGE = "^"
#: What a word on the wrong side costs the machine, against large weights.
SLACK = 1000.0
#: How often the machine learns from the clean words it was most wrong about.
ROUNDS = 3
REMEMBERED_WORDS = 1_500_000
#: Chance gives fewer than one word in a thousand this much evidence of being an insult.
LEAST_EVIDENCE = 7.0


def words_of(text: str | None) -> set[str]:
    """Distinct lower-case words without punctuation at their ends; too short ones have no kernel."""
    text = (text or "").lower()
    spaced = [m.replace(" ", "") for m in SPACED.findall(text)]
    return {w for raw in {*text.split(), *spaced} if len(w := raw.strip(EDGES)) >= ORDER}


def _codes(words: list[str], length: int) -> np.ndarray:
    codes = np.zeros((len(words), length), np.int32)
    for k, word in enumerate(words):
        codes[k, : len(word)] = np.frombuffer(word.encode("utf-32-le", "surrogatepass"), np.int32)
    return codes


def kernel(words: list[str], others: list[str] | None = None) -> np.ndarray:
    """Subsequence kernel of each word with each other one, all pairs side by side; without others, with itself."""
    a = _codes(words, max(map(len, words)))
    b = a[:, None] if others is None else _codes(others, max(map(len, others)))[None]
    n, m, t = len(words), b.shape[1], b.shape[2]
    # open_[i][..., j]: weighted common subsequences of i characters that end before j, up to the end of the prefixes.
    open_ = [np.ones((n, m, t + 1), np.float32)] + [np.zeros((n, m, t + 1), np.float32) for _ in range(1, ORDER)]
    total = np.zeros((n, m), np.float32)
    for x in a.T:
        same = (x[:, None, None] == b) & (x[:, None, None] > 0)
        live = (x > 0)[:, None]
        total += DECAY**2 * np.where(same, open_[-1][..., :-1], 0).sum(2) * live
        for i in range(ORDER - 1, 0, -1):
            met = np.where(same, open_[i - 1][..., :-1], 0) * np.float32(DECAY**2)
            run = np.zeros((n, m), np.float32)
            for j in range(t):
                run = np.float32(DECAY) * run + met[..., j]
                open_[i][..., j + 1] = np.float32(DECAY) * open_[i][..., j + 1] + run
    return total


def pieces_of(word: str) -> list[str]:
    """What the kernel sees of a word: overlapping pieces, with ``EDGE`` at both ends of the word.

    Marks between letters hide nothing: such a word is also read without them.
    """
    forms = (word,) if word.isalnum() else (word, "".join(filter(str.isalnum, word)))
    whole = [EDGE + f + EDGE for f in forms if len(f) >= ORDER]
    return [w[k : k + PIECE] for w in whole for k in range(0, max(1, len(w) - PIECE // 2), PIECE // 2)]


class ToxicityModel:
    """Landmarks, the machine's weights and the calibration; small enough to travel with each task."""

    def __init__(self, landmarks: list[str]) -> None:
        self.landmarks = landmarks
        self.norms = np.sqrt(kernel(landmarks)[:, 0])
        gram = kernel(landmarks, landmarks) / np.outer(self.norms, self.norms)
        values, vectors = np.linalg.eigh(gram.astype(float))
        kept = values > 0.001
        self.map = vectors[:, kept] / np.sqrt(values[kept])
        self.alphabet = np.array(sorted({ord(c) for w in landmarks for c in w}), np.int32)
        self.slope, self.shift = 1.0, 0.0
        self.known: dict[str, float] = {}
        self.weigh(np.zeros(self.map.shape[1]), -1.0)

    def _numbers(self, words: list[str]) -> np.ndarray:
        """Each word's characters as places in the alphabet of the landmarks, from 1; 0 for all others."""
        codes = _codes(words, max(map(len, words))).T
        at = np.searchsorted(self.alphabet, codes).clip(max=len(self.alphabet) - 1)
        return np.where(self.alphabet[at] == codes, at + 1, 0)

    def weigh(self, weights: np.ndarray, bias: float) -> None:
        """Set the machine's weights of the features.

        Its answer is then a weighted sum of a word's kernels with the landmarks, so a sum over the word's own
        subsequences. Their weights are tabled: a row for each two characters that begin one, a column for the third.
        """
        self.bias, codes, size = bias, self._numbers(self.landmarks), len(self.alphabet) + 1
        self.shares = self.map @ weights
        both = [codes[x] * size + codes[y] for x, y in combinations(range(len(codes)), 2) if (codes[y] > 0).any()]
        begins = np.unique(np.concatenate(both))
        begins = begins[begins % size > 0]
        self.rows = np.zeros(size * size, np.int32)
        self.rows[begins] = np.arange(1, len(begins) + 1) * size
        table = np.zeros((len(begins) + 1) * size)
        for x, y, z in combinations(range(len(codes)), ORDER):
            np.add.at(table, self.rows[codes[x] * size + codes[y]] + codes[z], self.shares / self.norms * DECAY ** (z - x + 1))
        table[:size] = table[::size] = 0
        self.table = table.astype(np.float32)

    def features(self, words: list[str]) -> np.ndarray:
        """Nyström features of the normalised kernel: a word's likeness to itself is 1."""
        parts = [words[k : k + 400] for k in range(0, len(words), 400)]
        return np.concatenate([kernel(some, self.landmarks) / (np.sqrt(kernel(some)) * self.norms) @ self.map for some in parts])

    def margins(self, words: list[str]) -> np.ndarray:
        """The machine's answer to each word: its features times the weights, plus the bias."""
        order, size = sorted(range(len(words)), key=lambda k: len(words[k])), len(self.alphabet) + 1
        out = np.empty(len(words))
        for first in range(0, len(words), 2000):
            places = order[first : first + 2000]
            some = [words[k] for k in places]
            codes, total = self._numbers(some), np.zeros(len(some), np.float32)
            for x, y in combinations(range(len(codes) - 1), 2):
                row = self.rows[codes[x] * size + codes[y]]
                for z in range(y + 1, len(codes)):
                    total += self.table[row + codes[z]] * np.float32(DECAY ** (z - x + 1))
            out[places] = total / np.sqrt(kernel(some)[:, 0]) + self.bias
        return out

    def fit(self, bad: np.ndarray, weight: np.ndarray, clean: np.ndarray) -> None:
        """Support vector machine on features, with squared slack, by Newton steps; both kinds of words weigh the same in all."""
        x = np.c_[np.concatenate([bad, clean]), np.ones(len(bad) + len(clean))]
        y = np.repeat([1.0, -1.0], [len(bad), len(clean)])
        cost = SLACK * np.concatenate([weight / weight.sum(), np.full(len(clean), 1 / max(1, len(clean)))])
        w, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1])
        ridge[-1, -1] = 1e-6
        wrong = np.ones(len(y), dtype=bool)
        for _ in range(30):
            held = x[wrong] * cost[wrong, None]
            w = np.linalg.solve(ridge + held.T @ x[wrong], held.T @ y[wrong])
            before, wrong = wrong, y * (x @ w) < 1
            if (wrong == before).all():
                break
        self.weigh(w[:-1], float(w[-1]))

    def calibrate(self, texts: list[str], toxic: np.ndarray) -> None:
        """Fit the chance of a word with margin ``m`` to be an insult, a logistic curve ``slope * m + shift``.

        Only texts have labels. A text is toxic if any of its words is an insult, which gives the likelihood.
        """
        margins, text = self.answers(texts)
        part = np.c_[margins, np.ones(len(margins))]
        held, prior = np.array([1.0, -4.0]), np.array([1.0, -4.0])
        for _ in range(200):
            z = part @ held
            clean = np.bincount(text, np.logaddexp(0, z), len(texts)) + 1e-9  # minus the logarithm of the chance to be clean
            slopes = np.stack([np.bincount(text, x / (1 + np.exp(-z)), len(texts)) for x in part.T], 1)
            odds = 1 / np.expm1(np.minimum(clean, 500))
            step = np.linalg.solve((slopes * odds[:, None]).T @ slopes + 0.1 * np.eye(2), slopes.T @ (toxic * (odds + 1) - 1) - 0.1 * (held - prior))
            held = held + step / max(1.0, 2 * np.abs(step).max())
            held[0] = max(held[0], 0.0)
        self.slope, self.shift = held.tolist()

    def score(self, texts: list[str | None]) -> np.ndarray:
        """Chance of label 1 per text: that any of its words is an insult."""
        margins, text = self.answers(texts)
        return -np.expm1(-np.bincount(text, np.logaddexp(0, self.slope * margins + self.shift), len(texts)))

    def answers(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The margins of every text's distinct words, and the number of the text that each belongs to."""
        bags = [words_of(t) for t in texts]
        new = list({w for bag in bags for w in bag} - self.known.keys())
        if len(self.known) + len(new) > REMEMBERED_WORDS:
            self.known.clear()
            new = list({w for bag in bags for w in bag})
        pieces = [(w, piece) for w in new for piece in pieces_of(w)]
        for (word, _), value in zip(pieces, self.margins([p for _, p in pieces]).tolist()):
            self.known[word] = max(self.known.get(word, value), value)
        sizes = [len(bag) for bag in bags]
        return np.fromiter(map(self.known.__getitem__, chain.from_iterable(bags)), float, sum(sizes)), np.repeat(np.arange(len(bags)), sizes)


def evidence(bags: list[set[str]], toxic: np.ndarray) -> dict[str, float]:
    """How much speaks against chance, for each word whose texts are mostly toxic.

    It is a log-likelihood ratio: chance alone gives a word ``e`` or more with at most ``exp(-e)``.
    """
    seen = Counter(w for bag in bags for w in bag)
    bad = Counter(w for bag, t in zip(bags, toxic) if t for w in bag)
    rate = toxic.mean() if len(toxic) else 0.0
    found = {}
    for word, n in bad.items():
        share = n / seen[word]
        if share > max(rate, 0.5):
            rest = (1 - share) * np.log((1 - share) / (1 - rate)) if share < 1 else 0.0
            found[word] = float(seen[word] * (share * np.log(share / rate) + rest))
    return found


def find_insults(bags: list[set[str]], toxic: np.ndarray, alarms: float) -> dict[str, float]:
    """All words that mark toxic texts, with their evidence.

    The evidence they need is what a share of ``alarms`` of the clean texts exceeds in a quarter
    of the rows, judged by the words of the others, and at least ``LEAST_EVIDENCE``.
    """
    apart = np.arange(len(bags)) % 4 == 0
    others = evidence([b for b, x in zip(bags, apart) if not x], toxic[~apart])
    worst = [max((others.get(w, 0.0) for w in bag), default=0.0) for bag, x, t in zip(bags, apart, toxic) if x and not t]
    level = max(LEAST_EVIDENCE, np.quantile(worst, 1 - alarms, method="higher") if worst else 0.0)
    return {w: e for w, e in evidence(bags, toxic).items() if e > level}


def unlike(words: list[str], most: int) -> list[str]:
    """Up to ``most`` of the words, each the least like those before it; the rest resemble one of them."""
    norms = np.sqrt(kernel(words)[:, 0]) if words else np.empty(0)
    chosen, left = [], np.ones(len(words))
    parts = np.zeros((len(words), most))
    for k in range(min(most, len(words))):
        best = int(left.argmax())
        if left[best] < 0.01:
            break
        likeness = kernel(words, [words[best]])[:, 0] / (norms * norms[best])
        parts[:, k] = (likeness - parts @ parts[best]) / np.sqrt(left[best])
        left = left - parts[:, k] ** 2
        chosen.append(words[best])
    return chosen


def disguised(piece: str) -> list[str]:
    """Made-up misspellings: at three places a letter is doubled, masked, or followed by another one."""
    places = sorted({1 + k * (len(piece) - 2) // 4 for k in (1, 2, 3)})
    return [piece[:k] + new + piece[k + 1 :] for k in places for new in (piece[k] * 2, "*", piece[k] + "xeno"[k % 4])]


def fit_toxicity(texts: list[str], toxic: np.ndarray, landmarks: int, clean_words: int, calibration_rows: int, alarms: float) -> ToxicityModel:
    """The model for labelled texts; see ``train_toxicity``."""
    apart = np.arange(len(texts)) % 4 == 3
    apart &= np.cumsum(apart) <= calibration_rows
    bags = [{p for w in words_of(t) for p in pieces_of(w)} for t, x in zip(texts, apart) if not x]
    marks = toxic[~apart]
    found = find_insults(bags, marks, alarms)
    insults = sorted(found, key=lambda w: (-found[w], w))
    seen = Counter(w for bag, t in zip(bags, marks) if not t for w in bag)
    usual = [w for w, _ in sorted(seen.items(), key=lambda x: (-x[1], x[0])) if w not in found]
    model = ToxicityModel([*unlike(insults, landmarks // 2), *usual[: landmarks // 2]] or ["none"])
    if insults:
        bad = [bag for bag, t in zip(bags, marks) if t and bag]
        held = Counter(w for bag in bad for w in bag & found.keys())
        forms = {w: [w, *disguised(w)] for w in insults}
        known = model.features([f for w in insults for f in forms[w]])
        weight = np.concatenate([np.r_[held[w], np.full(len(forms[w]) - 1, held[w] / len(forms[w]))] for w in insults])
        unsolved = [sorted(bag) for bag in bad if not bag & found.keys()]
        clean = usual[: clean_words // 2]
        chosen, x, more = set(clean), model.features(clean), known[:0]
        for turn in range(ROUNDS + 1):
            model.fit(np.concatenate([known, more]), np.r_[weight, np.ones(len(more))], x)
            if turn == ROUNDS:
                break
            # Next it learns from the clean words it was most wrong about, and from the worst word of toxic texts without known insults.
            worst = np.argsort(-model.margins(usual), kind="stable")[: clean_words // 2 // ROUNDS]
            new = [w for k in worst.tolist() if (w := usual[k]) not in chosen]
            chosen.update(new)
            x = np.concatenate([x, model.features(new)]) if new else x
            if unsolved:
                more = model.features([bag[int(model.margins(bag).argmax())] for bag in unsolved])
    if texts:
        rest = apart if apart.any() else ~apart
        model.calibrate([t for t, x in zip(texts, rest) if x], toxic[rest])
    return model


def train_toxicity(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
    sample_rows: int = 6000, landmarks: int = 64, clean_words: int = 20_000, calibration_rows: int = 2000, alarms: float = 0.02,
) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled rows, chosen by a hash of their id.

    Every word that marks toxic texts is an example of an insult; ``alarms`` is the share of clean texts that
    may hold one. Landmarks are the insults that are least like each other, and as many frequent
    words. ``clean_words`` bounds the words of clean texts that the machine is fitted to: half are the most
    frequent, half those it was most wrong about. A quarter of the rows, at most ``calibration_rows``,
    calibrates the scores and is not used otherwise. Rows without label, id or text are left out. Without a word that marks toxic texts, every text gets their share as its score.
    """
    turn = F.xxhash64(id_col)
    chosen = labels.where(F.col(label_col).isNotNull()).select(id_col, label_col).orderBy(turn, id_col).limit(sample_rows)
    texts = docs.select(id_col, text_col).where(F.col(text_col).isNotNull())
    rows = texts.join(F.broadcast(chosen), id_col).select(turn.alias("turn"), F.col(text_col).alias("text"), F.col(label_col).alias("label")).toPandas()
    rows = rows.sort_values(["turn", "text", "label"], ignore_index=True)
    return fit_toxicity(rows["text"].tolist(), rows["label"].to_numpy().astype(float), landmarks, clean_words, calibration_rows, alarms)


_models: dict[bytes, ToxicityModel] = {}


def _score(batches: Iterator[pa.RecordBatch], key: bytes, model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    if key not in _models:  # a worker's tasks share what it has learnt about words
        _models.clear()
        _models[key] = model
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(_models[key].score(part.column("text").to_pylist()))], ["id", "score"])


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, score)`` per row of ``docs``: the chance that its text is toxic, 0 to 1.

    Only the text counts. A null, empty or wordless text scores like the mildest word.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    key = model.table.tobytes() + repr((model.bias, model.landmarks, model.slope, model.shift)).encode()
    return rows.mapInArrow(lambda batches: _score(batches, key, model), f"id {kind}, score double")
