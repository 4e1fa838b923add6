"""Scores texts for toxicity by clauses that match a weighted grammar.

Insults are stems learned from labelled texts. A clause with an insult or a word
for a threat runs through a small automaton whose inputs are words for targets,
threats, negation and reported speech; where it ends says how much the insult
counts, and whether someone is threatened. "He is not an idiot" and "she said:
idiot" thus weigh less than "you idiot", and "I will kill you" needs no insult.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidemark.llm.words import Words, mix, split_words, text_runs

#: Labelled texts that the stems are learned from, at most, per label.
TRAINING_ROWS = 2_000

_STEM_BYTES = (4, 5, 6, 7, 8, 64)

# Words that change what an insult means, in English, German, French and Spanish.
TARGETS = "you your yourself du dich dein ihr euch tu toi vous votre usted tú vosotros"
THREATS = "kill hurt destroy beat burn töten schlagen tuer frapper matar golpear"
NEGATIONS = "not never isn't aren't nicht kein keine niemals jamais nunca tampoco"
REPORTS = "said says wrote quoted called claimed sagte schrieb nannte disait écrit dijo escribió llamó"

_CLASSES = {w: kind for kind, words in (("target", TARGETS), ("threat", THREATS), ("negation", NEGATIONS), ("report", REPORTS))
            for w in words.split()}
#: state -> input -> next state; an input that is not named changes nothing
_STEPS = {
    "plain": {"target": "aimed", "threat": "menacing", "negation": "denied", "report": "quoted"},
    "aimed": {"threat": "threat", "negation": "denied", "report": "quoted"},
    "menacing": {"target": "threat", "negation": "denied", "report": "quoted"},
    "threat": {"negation": "denied", "report": "quoted"},
    "denied": {"report": "quoted"},
    "quoted": {},
}
#: What an insult is worth in each state, and a threat by itself, before they are weighed on labelled texts.
STATE_WEIGHTS = {"plain": 0.9, "aimed": 1.0, "denied": 0.5, "quoted": 0.5, "threat": 0.9}
_PRIOR_TEXTS = 5

_CLAUSE_END = np.zeros(256, bool)
_CLAUSE_END[list(b".!?;:,\n")] = True


def _stems(words: Words, length: int) -> np.ndarray:
    """Hashes of the words' first ``length`` bytes; 0 for shorter words (64 means whole words)."""
    size = words.end - words.start
    whole = length == _STEM_BYTES[-1]
    end = words.end if whole else np.minimum(words.end, words.start + length)
    out = Words(words.data, words.start, end, words.first).hashes(lower=True)
    if not whole:
        out[size < length] = 0
    return out


def _heads(words: Words) -> np.ndarray:
    """A 16-bit value of each word's first four bytes, to pass over most words cheaply."""
    out = np.zeros(len(words.start), np.uint32)
    for k in range(4):
        byte = words.data[np.minimum(words.start + k, words.end - 1)] | 32
        out = out * np.uint32(2654435761) + byte
    return out >> np.uint32(16)


def _heads_of(names: list[str]) -> np.ndarray:
    """Which values of :func:`_heads` the given words have."""
    data, offsets = _joined(names)
    table = np.zeros(1 << 16, bool)
    table[_heads(split_words(data, offsets))] = True
    return table


def _joined(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    raw = [t.encode() for t in texts]
    return np.frombuffer(b"".join(raw), np.uint8), np.concatenate(([0], np.cumsum([len(r) for r in raw], dtype=np.int64)))


_CLASS_HEADS, _THREAT_HEADS = _heads_of(list(_CLASSES)), _heads_of(THREATS.split())


class Lexicon:
    """Stems of insults with the share of toxic texts among those that use them."""

    def __init__(self, stems: dict[int, dict[int, float]], heads: np.ndarray, states: dict[str, float]):
        self.stems, self.heads, self.states = stems, heads, states

    def find(self, words: Words, heads: np.ndarray) -> dict[int, float]:
        """Positions of words that start with a stem, and the stem's weight."""
        some = np.flatnonzero(self.heads[heads])
        if not len(some):
            return {}
        few = Words(words.data, words.start[some], words.end[some], np.array([0, len(some)]))
        found: dict[int, float] = {}
        for length, weights in self.stems.items():
            for i, h in zip(some.tolist(), _stems(few, length).tolist()):
                if h in weights:
                    found[i] = max(found.get(i, 0), weights[h])
        return found


def _clauses(words: Words, lexicon: Lexicon) -> Iterator[tuple[int, str, float]]:
    """``(text, state, weight)`` for every insult, as the automaton reads its whole clause.

    A text with a threat against someone gives one row more, with the state ``threat``.
    """
    if not len(words.start):
        return
    raw, heads = words.data, _heads(words)

    def kind(i: int) -> str | None:
        return _CLASSES.get(bytes(raw[words.start[i]:words.end[i]]).decode("utf-8", "replace").lower())

    hits = lexicon.find(words, heads)
    at = np.array(sorted({*hits, *(i for i in np.flatnonzero(_THREAT_HEADS[heads]).tolist() if kind(i) == "threat")}), np.int64)
    if not len(at):
        return
    signs = np.concatenate(([0], np.cumsum(_CLAUSE_END[raw], dtype=np.int32)))
    alone = _CLAUSE_END[raw[words.start]] & (words.end - words.start == 1)
    begins = np.zeros(len(words.start) + 1, bool)
    begins[words.first] = True
    begins[1:-1] |= (signs[words.start[1:]] > signs[words.end[:-1]]) | alone[:-1]
    clause = np.cumsum(begins[:-1])
    states = dict.fromkeys(clause[at].tolist(), "plain")
    known = np.flatnonzero(_CLASS_HEADS[heads])
    known = known[np.isin(clause[known], clause[at])]
    for i, c in zip(known.tolist(), clause[known].tolist()):
        states[c] = _STEPS[states[c]].get(kind(i), states[c])
    threatened = set()
    for i, c, text in zip(at.tolist(), clause[at].tolist(), (np.searchsorted(words.first, at, "right") - 1).tolist()):
        state = states[c]
        if i in hits:
            yield text, "aimed" if state in ("menacing", "threat") else state, hits[i]
        # Its weight is a share of texts, so it counts once for each.
        if state == "threat" and text not in threatened:
            threatened.add(text)
            yield text, state, 1.0


def _insults(texts: list[str], toxic: int) -> tuple[dict[int, dict[int, float]], np.ndarray]:
    """The stems that tell the first ``toxic`` texts from the others, and the heads of their words."""
    stems: dict[int, dict[int, float]] = {}
    heads = np.zeros(1 << 16, bool)
    words = split_words(*_joined(texts)).trimmed()
    if not toxic or not len(words.start):
        return stems, heads
    bad = np.repeat(np.arange(len(texts)) < toxic, np.diff(words.first))
    share = min(max(bad.mean(), 1e-3), 1 - 1e-3)
    name = words.hashes(lower=True)
    before = np.concatenate(([np.uint64(0)], name[:-1]))
    # A word counts once after each other word, so the rest of its places can go.
    keep = np.sort(np.unique(mix(name) ^ before, return_index=True)[1])
    bad, before = bad[keep], before[keep]
    words = Words(words.data, words.start[keep], words.end[keep], np.array([0, len(keep)]))
    del name, keep
    head = _heads(words)
    single = None
    for length in reversed(_STEM_BYTES):
        name = _stems(words, length)
        value, group = np.unique(name, return_inverse=True)
        _, pair = np.unique(group.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) ^ before, return_index=True)
        t = np.bincount(group[pair][bad[pair]], minlength=len(value))
        f = np.bincount(group[pair][~bad[pair]], minlength=len(value))
        # Evidence against chance, given how many stems are tried.
        part = np.clip(t / (t + f), 1e-9, 1 - 1e-9)
        evidence = t * np.log(part / share) + f * np.log((1 - part) / (1 - share))
        sure = np.flatnonzero((part >= 0.9) & (evidence >= np.log(len(value)) + 3) & (value != 0))
        # A stem that one word accounts for says nothing about other words.
        if single is None:
            single = t[group]
        else:
            most = np.zeros(len(value), t.dtype)
            np.maximum.at(most, group, single)
            sure = sure[most[sure] < 0.8 * t[sure]]
        stems[length] = dict(zip(value[sure].tolist(), ((t[sure] + 1) / (t[sure] + f[sure] + 2)).tolist()))
        heads[head[np.isin(group, sure)]] = True
    return stems, heads


def learn(toxic: list[str], clean: list[str]) -> Lexicon:
    """Finds the stems that tell toxic texts from clean ones.

    A stem's support is the number of different words it follows, so that a rare
    word in many copies of one text counts once.
    """
    texts, states = toxic + clean, dict(STATE_WEIGHTS)
    stems, heads = _insults(texts, len(toxic))
    if stems:
        lexicon = Lexicon(stems, heads, states)
        seen = {(a + text, state) for a, _, data, offsets in text_runs(pa.array(texts, pa.large_string()))
                for text, state, _ in _clauses(split_words(data, offsets).trimmed(), lexicon)}
        for state, weight in STATE_WEIGHTS.items():
            hit = [text < len(toxic) for text, s in seen if s == state]
            states[state] = (sum(hit) + weight * _PRIOR_TEXTS) / (len(hit) + _PRIOR_TEXTS)
    return Lexicon(stems, heads, states)


def _score(lexicon: Lexicon, text_column: str, names: list[str]):
    """A task function that gives the columns ``names`` and the score of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clear = np.ones(len(batch))
            for a, _, data, offsets in text_runs(batch[text_column]):
                words = split_words(data, offsets).trimmed()
                for text, state, weight in _clauses(words, lexicon):
                    clear[a + text] *= 1 - weight * lexicon.states[state]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in names), pa.array(1 - clear)], [*names, "score"])
    return run


def train(docs: DataFrame, labels: DataFrame, *, id_column: str = "doc_id", text_column: str = "text",
          label_column: str = "toxic", rows: int = TRAINING_ROWS) -> Lexicon:
    """Learns from at most ``rows`` texts of each label, chosen by a hash of their id."""
    marks = labels.select(F.col(id_column).alias("_id"), F.col(label_column).alias("_label")).dropna()

    def sample(label: int) -> list[str]:
        chosen = marks.where(F.col("_label") == label).orderBy(F.xxhash64("_id"), "_id").limit(rows)
        texts = docs.join(F.broadcast(chosen), F.col(id_column) == F.col("_id")).select(text_column).dropna()
        return [r[0] for r in texts.limit(rows).collect()]

    return learn(sample(1), sample(0))


def score_texts(docs: DataFrame, lexicon: Lexicon, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id, score)``: how likely each text is toxic, from 0 to 1.

    Null and empty texts, and texts without a learned stem or a threat, score 0. Repeated
    rows are all scored.
    """
    source = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    kind = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(_score(lexicon, "text", ["id"]), f"id {kind}, score double").withColumnRenamed("id", id_column)


def with_scores(docs: DataFrame, lexicon: Lexicon, *, text_column: str = "text") -> DataFrame:
    """Every row of ``docs`` with its ``score``, as in :func:`score_texts`."""
    schema = StructType([*docs.schema.fields, StructField("score", DoubleType())])
    return docs.mapInArrow(_score(lexicon, text_column, docs.columns), schema)
