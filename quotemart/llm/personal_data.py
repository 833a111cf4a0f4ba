"""Personal data in texts: fixed patterns, and further spans by weak supervision.

E-mail addresses, IP addresses, card numbers and phone numbers follow exact
patterns.  Other words with digits, ``@`` or ``=`` are candidates for
credentials and identifiers.  Simple labelers (patterns, a gazetteer, the words
before, plain-number shapes) vote on them or abstain; expectation maximisation
estimates how reliable each labeler is from their agreement over all documents,
and its posteriors train the classifier that decides each candidate.

Everything runs as Spark expressions; only the counts of vote combinations, at
most 3 to the power of the number of labelers, and of feature values reach the driver.
"""

from __future__ import annotations

import math
from collections import defaultdict

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotemart.llm.tables import id_and_text, written

#: Leftmost matches of each kind.  Runs are taken whole and only from their start, so long runs stay linear.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a kind to be searched at all.
HINTS = {"email": "text like '%@%'", "ip": r"text rlike '[0-9]\\.[0-9]++\\.[0-9]'", "card": r"text rlike '[0-9][\\x20-]?[0-9]'", "phone": "text like '%+%'"}
CANDIDATE = r"(?<![^\x20\x09-\x0D])(?=[^\x20\x09-\x0D0-9@=]*+[0-9@=])[^\x20\x09-\x0D]++"
CREDENTIAL = "credential"

_BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_SPANS = "array<struct<start:int,stop:int,value:string,before:string>>"
_LUHN = """aggregate(sequence(1, length({d})), 0, (sum, i) -> sum +
    if(i % 2 = 1, int(substring({d}, -i, 1)), int(substring({d}, -i, 1)) * 2 - if(int(substring({d}, -i, 1)) > 4, 9, 0))) % 10 = 0"""

#: Labelers of a candidate ``c``: 1 for private, 0 for not, null to abstain.
LABELERS = {
    "pattern": r"case when c.value rlike '(?i)(?:password|passwd|pwd|secret|token|api_?key)[=:].{6,}|^[A-Z]{4}[0-9A-Z]{12,}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30}$' then 1 end",
    "gazetteer": r"case when c.value rlike '(?i)^(?:password|passwd|pwd|secret|token|login|pin|ssn|iban|passport|akia|ghp|sk)' then 1 when c.value rlike '(?i)^(?:https?:|www|v[0-9]|isbn|cc|page|fig)' then 0 end",
    "context": r"case when c.before rlike '(?i)^(?:password|passwort|contraseña|key|secret|token|ssn|iban|passport|account|konto|cuenta|compte)[:=]?$' then 1 when c.before rlike '(?i)^(?:in|since|page|version|by|no|nr|cc|by-[a-z-]+|license|licence)[.:]?$' then 0 end",
    "length": r"case when length(c.value) < 9 then 0 when length(regexp_replace(c.value, '[^0-9A-Z]', '')) >= 10 then 1 end",
    "number": r"case when c.value rlike '^[^0-9A-Za-z]*[0-9]{1,8}(?:[.,:/][0-9]+)*[^0-9]{0,3}$' then 0 when c.value rlike '[0-9]' and c.value rlike '[A-Za-z]' and length(c.value) >= 16 then 1 end",
}
#: Features of a candidate for the final classifier; each has a handful of values.
FEATURES = {
    "length": "least(length(c.value) div 4, 8)",
    "digits": "int(round(4 * length(regexp_replace(c.value, '[^0-9]', '')) / length(c.value)))",
    "capitals": "int(round(4 * length(regexp_replace(c.value, '[^A-Z]', '')) / length(c.value)))",
    "sign": "case when c.value like '%=%' then 1 when c.value like '%@%' then 2 when c.value like '%.%' then 3 else 0 end",
}
#: Matches that are handled at once in a text.
BLOCK = 64
#: Posterior from which a candidate becomes a span.
ACCEPT = 0.9


def _blocks(items: str) -> str:
    """SQL for an array cut into arrays of ``BLOCK`` items, so that steps which copy or compare arrays stay short."""
    return f"transform(sequence(0, (size({items}) - 1) div {BLOCK}), b -> slice({items}, b * {BLOCK} + 1, {BLOCK}))"


def _found(pattern: str) -> str:
    """SQL for all matches with their code point offsets and the word before each."""
    quoted = "r'" + pattern + "'"
    parts = f"arrays_zip(split(text, {quoted}, -1), regexp_extract_all(text, {quoted}, 0))"
    spans = f"""aggregate(block, named_struct('at', start, 'spans', cast(array() as {_SPANS})),
      (state, x) -> named_struct('at', state.at + length(x.`0`) + coalesce(length(x.`1`), 0),
        'spans', if(x.`1` is null, state.spans, concat(state.spans, array(named_struct('start', state.at + length(x.`0`),
          'stop', state.at + length(x.`0`) + length(x.`1`), 'value', x.`1`, 'before', regexp_extract(right(x.`0`, 40), r'([^\\s]+)\\s*$', 1))))))).spans"""
    starts = """aggregate(blocks, array(0), (starts, block) -> concat(starts, array(element_at(starts, -1)
      + aggregate(block, 0, (n, x) -> n + length(x.`0`) + coalesce(length(x.`1`), 0)))))"""
    return f"""flatten(transform(array({parts}), parts -> transform(array({_blocks('parts')}), blocks ->
      zip_with(blocks, slice({starts}, 1, size(blocks)), (block, start) -> {spans}))[0])[0])"""


def _apart(candidates: str, spans: str) -> str:
    """SQL for the candidates that overlap no span; each block is compared with the spans in its reach."""
    near = f"filter({spans}, m -> m.start < element_at(block, -1).stop and block[0].start < m.stop)"
    return f"""flatten(transform(array({candidates}), found -> if(size(found) = 0, array(found), transform({_blocks('found')}, block ->
      transform(array({near}), near -> filter(block, c -> not exists(near, m -> m.start < c.stop and c.start < m.stop)))[0])))[0])"""


def _checked(kind: str) -> str:
    """SQL condition that a match ``m`` of a kind must meet."""
    digits = "regexp_replace(m.value, '[^0-9]', '')"
    return {"email": "true", "ip": f"m.value rlike '^{_BYTE}(?:[.]{_BYTE}){{3}}$'",
            "card": f"length({digits}) between 16 and 19 and {_LUHN.format(d=digits)}",
            "phone": f"length({digits}) between 8 and 15"}[kind]


def _joined(kind: str) -> Column:
    return F.expr(f"transform({kind}, m -> concat('{kind}:', m.start, ':', m.stop))")


def reliabilities(votes: list[tuple[tuple[int | None, ...], int]], steps: int = 50) -> dict[tuple[int | None, ...], float]:
    """Posterior that a candidate with each combination of votes is private, by expectation maximisation."""
    posterior = {v: (sum(x == 1 for x in v) + 0.3) / (sum(x is not None for x in v) + 1) for v, _ in votes}
    for _ in range(steps):
        yes = sum(n * posterior[v] for v, n in votes) + 1
        no = sum(n * (1 - posterior[v]) for v, n in votes) + 1
        rates: dict[tuple[int, int | None], tuple[float, float]] = defaultdict(lambda: (0.5, 0.5))
        for v, n in votes:
            for i, x in enumerate(v):
                a, b = rates[i, x]
                rates[i, x] = a + n * posterior[v], b + n * (1 - posterior[v])
        posterior = {v: 1 / (1 + math.exp(min(500, math.log(no / yes) + sum(
            math.log(rates[i, x][1] / (no + 1)) - math.log(rates[i, x][0] / (yes + 1)) for i, x in enumerate(v) if x is not None)))) for v, _ in votes}
    return posterior


def _classifier(candidates: DataFrame) -> str | None:
    """SQL for the log odds that a candidate ``c`` is private; None without candidates."""
    counts = (candidates.selectExpr(*(f"{sql} as vote_{k}" for k, sql in LABELERS.items()), *(f"{sql} as {k}" for k, sql in FEATURES.items()))
              .groupBy(*(f"vote_{k}" for k in LABELERS), *FEATURES).agg(F.count(F.lit(1)).alias("n")).collect())
    if not counts:
        return None
    votes: dict[tuple, int] = defaultdict(int)
    for row in counts:
        votes[tuple(row[:len(LABELERS)])] += row.n
    posterior = reliabilities(sorted(votes.items(), key=str))
    seen: dict[tuple[str, int], list[float]] = defaultdict(lambda: [0.5, 0.5])
    total = [1.0, 1.0]
    for row in counts:
        p = posterior[tuple(row[:len(LABELERS)])]
        for slot in [total, *(seen[k, row[k]] for k in FEATURES)]:
            slot[0] += row.n * p
            slot[1] += row.n * (1 - p)
    terms = [repr(math.log(total[0] / total[1]))]
    for name, sql in FEATURES.items():
        cases = " ".join(f"when {value} then {math.log(p / total[0] / (q / total[1]))!r}D" for (k, value), (p, q) in sorted(seen.items()) if k == name)
        terms.append(f"case {sql} {cases} else 0D end")
    return " + ".join(terms)


def personal_data(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every document.

    Returns ``id_column``, ``n_email``, ``n_ip``, ``n_card``, ``n_phone``,
    ``base_sha256`` (digest of these four kinds' spans) and ``spans``, all spans
    as ``kind:start:end`` in code points, credentials last.  Null texts count as
    empty.  Rows with a null id are left out, rows that repeat an id are
    searched one by one, other columns are ignored, and an empty table gives an
    empty result.
    """
    texts = id_and_text(documents, id_column, text_column)
    for kind, pattern in PATTERNS.items():
        texts = texts.withColumn(kind, F.expr(f"filter(if({HINTS[kind]}, {_found(pattern)}, cast(array() as {_SPANS})), m -> {_checked(kind)})"))
    base = "concat(" + ", ".join(PATTERNS) + ")"
    found = texts.withColumn("candidates", F.expr(
        _apart(f"if(text rlike '[0-9@=]', {_found(CANDIDATE)}, cast(array() as {_SPANS}))", base)))
    found = written(found.drop("text"), "personal-data")

    odds = _classifier(found.select(F.explode("candidates").alias("c")))
    accepted = f"filter(candidates, c -> {odds} >= {math.log(ACCEPT / (1 - ACCEPT))!r}D)" if odds else "candidates"
    found = found.withColumn(CREDENTIAL, F.expr(accepted))
    return found.select(F.col("id").alias(id_column), *(F.size(k).cast("long").alias(f"n_{k}") for k in PATTERNS),
                        F.sha2(F.concat_ws(",", *map(_joined, PATTERNS)), 256).alias("base_sha256"),
                        F.concat_ws(",", *map(_joined, [*PATTERNS, CREDENTIAL])).alias("spans"))
