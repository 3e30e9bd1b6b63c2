"""Replace personal data with surrogates of the same type, format, gender and script.

Detected are e-mail and IP addresses, phone, card and social security numbers,
access keys and passwords, and names of persons: words after a title such as
`Mrs`, or a known given name with a family name, and from then on every mention of
either name in the document. A surrogate is a keyed hash of what it replaces, so an
entity gets the same one throughout the corpus, however it is written, and nobody
without the key can compute it.

Two entities could hash to one surrogate, or a surrogate could be somebody's real
data. So all entities of the corpus are gathered first and their surrogates
compared by a join; where two clash, one keeps it and the rest draw again, until
none do. The few entities that drew again travel with the documents that hold them.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wardstat.llm.common import read, stage

KEY = b"replace this key for every corpus"

#: Titles by gender; neutral ones leave it to the given name.
TITLES = {
    "female": "Mrs Ms Miss Mme Madame Frau Señora Sra Госпожа Г-жа".split(),
    "male": "Mr Mister Monsieur Herr Señor Sr Господин Г-н".split(),
    "neutral": "Dr Prof".split(),
}
#: Common given names by gender, to find persons without a title.
GIVEN = {
    "female": "Mary Patricia Jennifer Linda Elizabeth Susan Jessica Sarah Karen Emily Anna Maria Marie Sophie Claire Camille Ursula Monika Sabine Carmen Lucía Isabel Анна Мария Елена Ольга Наталья Татьяна Ирина".split(),
    "male": "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Peter Hans Jürgen Wolfgang Klaus Pierre Jean François Antonio José Manuel Juan Иван Александр Сергей Дмитрий Андрей Михаил Николай".split(),
}
GENDER_OF_TITLE = {t: g for g, titles in TITLES.items() for t in titles}
GENDER_OF_GIVEN = {n: g for g, names in GIVEN.items() for n in names}

EMAIL = re.compile(r"[A-Za-z0-9._%+\-]+@[A-Za-z0-9\-]+(?:\.[A-Za-z0-9\-]+)*\.[A-Za-z]{2,}")
OCTET = r"(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
NUMBERS = re.compile(
    rf"(?P<ip>(?<![0-9.])(?:{OCTET}\.){{3}}{OCTET}(?!\.?[0-9]))"
    r"|(?P<phone>\+1[ .\-]?(?:\([0-9]{3}\)|[0-9]{3})[ .\-]?[0-9]{3}[ .\-]?[0-9]{4}(?![0-9])"
    r"|\+[2-9][0-9]{0,2}[ .\-]?(?:\([0-9]{1,4}\)[ .\-]?)?[0-9]{2,4}(?:[ .\-]?[0-9]{2,4}){1,3}(?![0-9])"
    r"|(?<![0-9])\([0-9]{3}\) ?[0-9]{3}[\-. ][0-9]{4}(?![0-9])|(?<![0-9.\-])[0-9]{3}[\-.][0-9]{3}[\-.][0-9]{4}(?![0-9\-]))"
    r"|(?P<ssn>(?<![0-9\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9\-]))"
    r"|(?P<card>(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}(?P<gap>[ \-])[0-9]{4}(?P=gap)[0-9]{4}(?P=gap)[0-9]{1,7})(?![0-9]))"
)
SECRET = re.compile(
    r"""\b(?P<key>(?:AKIA|ASIA)[0-9A-Z]{16})\b|(?i:\b(?:password|passwd|pwd|secret|token|api[_\-]?key|access[_\-]?key))\s*[=:]\s*["']?(?P<secret>[^\s"',;]{6,})"""
)
CAPITALIZED = r"[^\W\d_a-zà-öø-ÿа-я][\w'’\-]+"
TITLED = re.compile(rf"(?<!\w)(?P<title>{'|'.join(sorted(GENDER_OF_TITLE, key=len, reverse=True))})(?:\.\s*|\s+)(?P<names>{CAPITALIZED}(?: {CAPITALIZED}){{0,2}})")
KNOWN = re.compile(rf"(?<!\w)(?P<names>(?:{'|'.join(GENDER_OF_GIVEN)}) {CAPITALIZED})")


class Entity(NamedTuple):
    """`value` is the same for all spellings of an entity; `kind` fixes what its surrogate looks like."""

    start: int
    end: int
    kind: str
    value: str


def script_of(word: str) -> str:
    return "cyrillic" if any("Ѐ" <= c <= "ӿ" for c in word) else "latin"


def _persons(text: str) -> Iterator[Entity]:
    titled = any(t in text for t in GENDER_OF_TITLE)
    known = any(f"{name} " in text for name in GENDER_OF_GIVEN)
    kinds: dict[str, str] = {}
    for found in (*(TITLED.finditer(text) if titled else ()), *(KNOWN.finditer(text) if known else ())):
        *given, family = found["names"].split(" ")
        gender = GENDER_OF_TITLE.get(found.groupdict().get("title"), "neutral")
        if gender == "neutral":
            gender = next((GENDER_OF_GIVEN[g] for g in given if g in GENDER_OF_GIVEN), gender)
        for part, names in (("given", given), ("family", [family])):
            for name in names:
                kinds.setdefault(name, f"{part} {gender} {script_of(name)}")
    if kinds:
        for mention in re.finditer(rf"(?<!\w)(?:{'|'.join(map(re.escape, sorted(kinds, key=len, reverse=True)))})(?!\w)", text):
            yield Entity(*mention.span(), kinds[mention[0]], mention[0].lower())


def find_entities(text: str | None) -> list[Entity]:
    """All entities of a whole text, from left to right; of overlapping ones the first, then the longest."""
    if not text:
        return []
    found = []
    if "=" in text or ":" in text or "AKIA" in text or "ASIA" in text:
        found += [Entity(*m.span(m.lastgroup), "secret", m[m.lastgroup]) for m in SECRET.finditer(text)]
    if "@" in text:
        found += [Entity(*m.span(), "email", m[0].lower()) for m in EMAIL.finditer(text)]
    if re.search("[0-9]", text):
        for m in NUMBERS.finditer(text):
            kind = next(k for k in ("ip", "phone", "ssn", "card") if m[k])
            digits = m[0] if kind == "ip" else re.sub("[^0-9]", "", m[0])
            found.append(Entity(*m.span(), kind, "1" + digits if kind == "phone" and m[0][0] != "+" else digits))
    found += _persons(text)
    kept, end = [], 0
    for entity in sorted(found, key=lambda e: (e.start, -e.end)):
        if entity.start >= end:
            kept.append(entity)
            end = entity.end
    return kept


class Draws:
    """An endless row of keyed pseudo-random numbers for one entity."""

    def __init__(self, key: bytes, *what: object) -> None:
        self.seed, self.count, self.left = (key, repr(what).encode()), 0, b""

    def below(self, n: int) -> int:
        if len(self.left) < 4:
            self.left = hashlib.blake2b(self.seed[1] + b"%d" % self.count, key=self.seed[0][:64]).digest()
            self.count += 1
        number, self.left = int.from_bytes(self.left[:4], "big"), self.left[4:]
        return number % n

    def one_of(self, choices: str | list[str]) -> str:
        return choices[self.below(len(choices))]

    def like(self, value: str) -> str:
        """Each letter and digit replaced by one of its kind; hexadecimal text stays hexadecimal."""
        low = "abcdef" if re.fullmatch("[0-9a-f]{8,}", value) else "abcdefghijklmnopqrstuvwxyz"
        kinds = (("0", "9", "0123456789"), ("a", "z", low), ("A", "Z", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
        return "".join(next((self.one_of(chars) for a, z, chars in kinds if a <= c <= z), c) for c in value)


#: Sounds that invented names are made of, by script: first parts, then endings by part of the name and gender.
SOUNDS = {
    "latin": "ba be bo da del fa fer ga gi ha hel ka ker la lin lo ma mel mo na ner no pa pel ra ri ro sa sel ta tor va ver wil za".split(),
    "cyrillic": "ба бе бо ва ве га гро да де жа за зо ка ко ла ле ло ма ме мо на не ра ро са со та то фе ша".split(),
}
ENDINGS = {
    "latin": {"given female": ["na", "lia", "ra"], "given male": ["do", "min", "ric"], "given neutral": ["ny", "ris"], "family": ["man", "ton", "ley", "berg", "vale", "court"]},
    "cyrillic": {"given female": ["на", "лия"], "given male": ["мир", "слав"], "given neutral": ["ша"], "family female": ["ова", "ина"], "family": ["ов", "ин"]},
}


def _luhn_sum(digits: str) -> int:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits)))


def surrogate(kind: str, value: str, attempt: int, key: bytes) -> str:
    """The surrogate that `attempt` gives an entity, in the same normal form as `value`."""
    draw = Draws(key, kind.partition(" ")[0], value, attempt)
    if kind == "email":
        name, _, domain = value.partition("@")
        return f"{draw.like(name)}@{draw.like(domain.rpartition('.')[0])}.example"
    if kind == "ip":
        return ".".join(["10" if attempt < 4 else str(draw.below(256)), *(str(draw.below(256)) for _ in range(3))])
    if kind == "phone":
        return value[:1] + str(2 + draw.below(8)) + draw.like(value[2:])
    if kind == "ssn":
        return "9" + draw.like(value[1:])
    if kind == "card":
        body = value[0] + draw.like(value[1:-1])
        check = str(-_luhn_sum(body + "0") % 10)
        return body + (check if _luhn_sum(value) % 10 == 0 else str((int(check) + 1 + draw.below(9)) % 10))
    if kind == "secret":
        return (value[:4] + draw.like(value[4:])) if value[:4] in ("AKIA", "ASIA") else draw.like(value)
    part, gender, script = kind.split(" ")
    endings = ENDINGS[script].get(f"{part} {gender}") or ENDINGS[script][part]
    return "".join(draw.one_of(SOUNDS[script]) for _ in range(2 + attempt // 3)) + draw.one_of(endings)


def in_format_of(original: str, kind: str, replacement: str) -> str:
    """Write a surrogate as the original was written: its punctuation, its capitals."""
    if kind in ("phone", "ssn", "card"):
        digits = iter(replacement[-len(re.sub("[^0-9]", "", original)) :])
        return re.sub("[0-9]", lambda _: next(digits), original)
    if kind in ("ip", "secret"):
        return replacement
    if len(original) > 1 and original.isupper():
        return replacement.upper()
    return replacement if kind == "email" else replacement.capitalize()


def replace_entities(text: str | None, attempts: dict[tuple[str, str], int], key: bytes = KEY) -> tuple[str | None, int]:
    """The text with its entities replaced, and how many there were. `attempts` names entities that drew more than once."""
    parts, at, entities = [], 0, find_entities(text)
    for start, end, kind, value in entities:
        new = surrogate(kind, value, attempts.get((kind, value), 0), key)
        parts += [text[at:start], in_format_of(text[start:end], kind, new)]
        at = end
    return ("".join(parts) + text[at:] if entities else text), len(entities)


def settle_surrogates(entities: DataFrame, key: bytes = KEY) -> DataFrame:
    """(kind, value, attempt, surrogate) for distinct `entities` (kind, value), no surrogate twice and none a real value.

    Surrogates are compared by the first word of `kind`, so that given names of
    either gender count as one type. Of clashing entities, the one that drew first
    keeps its surrogate; each round the others draw once more.
    """

    @F.pandas_udf("string")
    def drawn(kind: pd.Series, value: pd.Series, attempt: pd.Series) -> pd.Series:
        return pd.Series([surrogate(k, v, int(a), key) for k, v, a in zip(kind, value, attempt)], dtype="object")

    entities = stage(entities.withColumn("attempt", F.lit(0)), "entities")
    group = F.substring_index("kind", " ", 1)
    real = entities.select(group.alias("real_group"), F.col("value").alias("real_value")).distinct()
    settled = stage(entities.withColumn("surrogate", drawn("kind", "value", "attempt")), "surrogates")
    while True:
        rank = F.dense_rank().over(Window.partitionBy(group, "surrogate").orderBy("attempt", "value"))
        taken = settled.withColumn("rank", rank).join(real, (group == F.col("real_group")) & (F.col("surrogate") == F.col("real_value")), "left")
        judged = stage(taken.select("kind", "value", "attempt", "surrogate", ((F.col("rank") > 1) | F.col("real_value").isNotNull()).alias("clash")), "surrogates")
        if judged.where("clash").isEmpty():
            return judged.drop("clash")
        again = judged.where("clash").withColumn("attempt", F.col("attempt") + 1)
        again = again.withColumn("surrogate", drawn("kind", "value", "attempt"))
        settled = stage(judged.where("not clash").union(again).drop("clash"), "surrogates")


def replace_personal_data(docs: DataFrame, *, doc_id: str = "doc_id", text: str = "text", key: bytes = KEY) -> DataFrame:
    """All columns of `docs`, with surrogates in `text`, and `replaced`, the number of entities found.

    Null and empty texts stay as they are. Repeated rows and rows with a null id
    are treated like others. A table with a column `replaced` gets it overwritten.
    """

    def gather(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            found = {(i, e.kind, e.value) for i, t in zip(rows["doc"], rows["text"]) for e in find_entities(t)}
            yield pd.DataFrame(sorted(found), columns=["doc", "kind", "value"])

    id_text = F.coalesce(F.col(doc_id).cast("string"), F.lit(""))
    held = stage(docs.select(id_text.alias("doc"), F.col(text).alias("text")).mapInPandas(gather, "doc string, kind string, value string"), "found-entities")
    redrawn = settle_surrogates(held.select("kind", "value").distinct(), key).where("attempt > 0").drop("surrogate")
    by_doc = held.join(redrawn, ["kind", "value"]).groupBy(F.col("doc").alias("of_doc")).agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("redrawn"))
    by_doc = stage(by_doc, "redrawn-entities")

    @F.pandas_udf("text string, replaced int")
    def masked(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, redrawn in batches:
            done = [replace_entities(t, {(r["kind"], r["value"]): r["attempt"] for r in more} if more is not None else {}, key) for t, more in zip(texts, redrawn)]
            yield pd.DataFrame(done, columns=["text", "replaced"])

    doc = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("doc")
    joined = docs.select(doc, id_text.alias("id_text")).join(by_doc, F.col("id_text") == F.col("of_doc"), "left")
    done = joined.select("doc", masked(F.col("doc")[text], F.col("redrawn")).alias("new"))
    same = [F.col("new.text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns if c != "replaced"]
    return done.select(*same, F.col("new.replaced").alias("replaced"))


def documents_with_surrogates(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its personal data replaced, and the number of replacements."""
    return replace_personal_data(read(spark, root, "documents").select("doc_id", "text"))
