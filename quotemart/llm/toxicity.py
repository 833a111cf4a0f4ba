"""Toxicity by a weighted finite-state grammar over clauses.

Words become symbols: insult, threat, target, negation, report.  A cascade of
small transducers rewrites them: a negation turns a following insult or threat
into a denied one, reported speech into a quoted one, and a target marks the
clause as aimed at somebody.  Each clause with an insult or threat ends in one
pattern, and a text's score weighs its patterns.

The insults and the pattern weights are learnt from a bounded sample of labelled
texts.  Insults may be whole words or word beginnings, so inflected and compound
forms of a language match too.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Labelled texts to learn from, taken in hash order of their ids.
TRAINING_TEXTS = 12_000
#: Toxic texts that a learnt insult must explain beyond the others, and its least share of toxic texts.
MIN_SUPPORT, MIN_PRECISION = 4, 0.95
#: Score from which a text is predicted to be toxic.
THRESHOLD = 0.3

#: Words of each symbol in English, German, French and Spanish.
THREATS = "kill murder strangle stab shoot umbringen töten erschießen tuer égorger matar asesinar".split()
TARGETS = "you your yours yourself he she they them him her du dich dir dein ihr euch sie tu te toi ton vous votre tú ti usted ustedes vosotros".split()
NEGATIONS = "not never no isn't aren't wasn't don't nobody nicht kein keine keiner nie pas jamais aucun aucune nunca jamás ningún ninguna".split()
REPORTS = "said says saying told called quoted wrote reported claimed sagte sagt schrieb nannte dit disait écrit appelé dijo dice escribió llamó".split()

_WORD = re.compile(r"[^\W\d_]+(?:'[^\W\d_]+)?")
_CLAUSE_END = re.compile(r"[.!?;\n]")

Transducer = dict[tuple[str, str], tuple[str, str]]

#: (state, symbol) -> (next state, symbol written); other pairs keep state and symbol.
NEGATION: Transducer = {("", "negation"): ("open", "")} | {("open", x): ("", f"denied {x}") for x in ("insult", "threat")}
REPORTED: Transducer = {("", "report"): ("open", "")} | {("open", x): ("open", f"quoted {x}") for x in ("insult", "threat")}
AIMED: Transducer = {("", "target"): ("open", "")} | {("open", x): ("open", f"aimed {x}") for x in ("insult", "threat")}

SYMBOLS = ("insult", "threat", "target", "negation", "report")
#: Patterns of a clause, from the least to the most serious.
PATTERNS = ("denied threat", "quoted threat", "denied insult", "quoted insult", "threat", "insult", "aimed threat", "aimed insult")


def compose(*cascade: Transducer) -> dict[tuple[tuple[str, ...], str], tuple[tuple[str, ...], str]]:
    """One transducer that does what the cascade does, each reading what the one before writes."""
    states = list(product(*({s for s, _ in t} | {""} for t in cascade)))
    table = {}
    for state, symbol in product(states, SYMBOLS):
        following, written = [], symbol
        for own, transducer in zip(state, cascade):
            own, written = transducer.get((own, written), (own, written))
            following.append(own)
        table[state, symbol] = tuple(following), written
    return table


GRAMMAR = compose(NEGATION, REPORTED, AIMED)


@dataclass
class Lexicon:
    """Symbols of whole words and of word beginnings."""

    words: dict[str, str]
    stems: dict[str, str]

    def symbol(self, word: str) -> str | None:
        return self.words.get(word) or next((self.stems[word[:n]] for n in (4, 5, 6) if word[:n] in self.stems), None)

    def triggers(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, symbol in (self.words | self.stems).items():
            if symbol in ("insult", "threat"):
                found.add_word(term, len(term))
        if len(found):
            found.make_automaton()
        return found


def clause_patterns(text: str, lexicon: Lexicon, triggers: ahocorasick.Automaton) -> np.ndarray:
    """How many clauses of the lower-cased text end in each pattern."""
    counts, done = np.zeros(len(PATTERNS)), -1
    if not len(triggers):
        return counts
    for last, length in triggers.iter(text):
        if last < done:
            continue
        begin = max(text.rfind(x, 0, last - length + 1) for x in ".!?;\n") + 1
        end = _CLAUSE_END.search(text, last)
        done = end.start() if end else len(text)
        state, worst = ("",) * 3, -1
        for word in _WORD.findall(text, begin, done):
            if symbol := lexicon.symbol(word):
                state, written = GRAMMAR[state, symbol]
                worst = max(worst, PATTERNS.index(written) if written in PATTERNS else -1)
        if worst >= 0:
            counts[worst] += 1
    return counts


def _terms(text: str) -> set[str]:
    words = set(_WORD.findall(text))
    return words | {w[:n] + "*" for w in words for n in (4, 5, 6) if len(w) > n}


def learn_lexicon(texts: list[str], toxic: np.ndarray) -> Lexicon:
    """The fewest words and word beginnings that occur in toxic texts only and together explain them."""
    found = [_terms(t) for t, y in zip(texts, toxic) if y]
    support = Counter(term for terms in found for term in terms)
    wanted = {t for t, n in support.items() if n >= MIN_SUPPORT}
    clean = Counter(term for t, y in zip(texts, toxic) if not y for term in _terms(t) & wanted)
    wanted = {t for t in wanted if support[t] >= MIN_PRECISION * (support[t] + clean[t])}
    open_texts, chosen = [terms & wanted for terms in found], []
    while True:
        left = Counter(term for terms in open_texts for term in terms)
        best = max(left, key=lambda t: (left[t], not t.endswith("*"), len(t), t), default=None)
        if best is None or left[best] < MIN_SUPPORT:
            break
        chosen.append(best)
        open_texts = [terms for terms in open_texts if best not in terms]
    symbols = {w: s for s, words in (("report", REPORTS), ("negation", NEGATIONS), ("target", TARGETS), ("threat", THREATS)) for w in words}
    return Lexicon(symbols | {t: "insult" for t in chosen if not t.endswith("*")}, {t[:-1]: "insult" for t in chosen if t.endswith("*")})


def learn_weights(patterns: np.ndarray, toxic: np.ndarray, steps: int = 30) -> np.ndarray:
    """Logistic regression on whether each pattern occurs; the last weight is the constant.

    Weights are drawn towards 3 for open patterns and 0 for denied and quoted ones, which decides patterns never seen.
    """
    x = np.column_stack([np.minimum(patterns, 1), np.ones(len(patterns))])
    prior = np.array([0.0] * 4 + [3.0] * 4 + [-3.0])
    weights = prior.copy()
    for _ in range(steps):
        p = 1 / (1 + np.exp(-x @ weights))
        curvature = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(prior))
        weights -= np.clip(np.linalg.solve(curvature, x.T @ (p - toxic) + 0.1 * (weights - prior)), -2, 2)
    return weights


def toxicity_scores(documents: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                    label_column: str = "toxic", training_texts: int = TRAINING_TEXTS) -> DataFrame:
    """``id_column``, ``held_out``, ``score`` (0 to 1) and ``predicted`` for every document.

    Labels are learnt from rows whose id has a CRC-32, as text, of 0, 1 or 3
    modulo 4; the others are ``held_out``.  Null and empty texts get the score
    of a text without patterns.  Rows with a null id are left out, rows that
    repeat an id are scored one by one, and other columns are ignored.  Without
    labels only threats count.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.lower(F.coalesce(text_column, F.lit(""))).alias("text")).where("id is not null")
    held_out = F.crc32(F.col("id").cast("string")) % 4 == 2
    sample = (labels.select(F.col(id_column).cast("long").alias("id"), F.col(label_column).cast("int").alias("toxic"))
              .where(F.col("toxic").isNotNull() & ~held_out).orderBy(F.xxhash64("id"), "id", "toxic").limit(training_texts))
    rows = texts.join(F.broadcast(sample), "id").select("text", "toxic").toArrow()
    seen = dict(zip(rows.column("text").to_pylist(), rows.column("toxic").to_pylist()))
    train, toxic = list(seen), np.array(list(seen.values()), dtype=float)
    lexicon = learn_lexicon(train, toxic)
    triggers = lexicon.triggers()
    patterns = np.array([clause_patterns(t, lexicon, triggers) for t in train]).reshape(-1, len(PATTERNS))
    weights = learn_weights(patterns, toxic)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = lexicon.triggers()
        for batch in batches:
            counts = np.array([clause_patterns(t, lexicon, own) for t in batch.column(1).to_pylist()]).reshape(-1, len(PATTERNS))
            score = 1 / (1 + np.exp(-(np.minimum(counts, 1) @ weights[:-1] + weights[-1])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(score)], ["id", "score"])

    return (texts.mapInArrow(run, "id long, score double")
            .select(F.col("id").alias(id_column), held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")))
