"""Find and redact personal data.

E-mail addresses, IP addresses, card numbers and international phone numbers
are found by their format.  Beyond these, generous patterns propose spans that
may be personal data, and boosted trees decide on each from its format and the
words around it.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.batches import add_columns, unused_name
from paddock.llm.boosting import BoostedTrees

#: In this order where two spans start at the same place.
KINDS = ["email", "ip", "card", "phone", "iban", "ssn"]

Span = tuple[str, int, int]

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")


def luhn(digits: str) -> bool:
    """Whether the last digit checks the others."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def emails(text: str) -> Iterator[Span]:
    """Addresses, leftmost first: the longest local part before each ``@`` that a domain follows."""
    done = 0
    for domain in _DOMAIN.finditer(text):
        start = domain.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < domain.start():
            yield "email", start, domain.end()
            done = domain.end()


def formatted(text: str) -> list[Span]:
    """Spans whose format alone shows personal data, by start and then kind."""
    found = list(emails(text)) if "@" in text else []
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text)
                  if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m[0].split("."))]
        found += [("card", *m.span()) for m in _CARD.finditer(text)
                  if m.end() - m.start() >= 12 and 12 <= len(digits := _digits(m[0])) <= 19 and luhn(digits)]
        if "+" in text:
            found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return by_place(found)


def by_place(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0]), span[2]))


#: Formats that personal data and other text share.
_PROPOSED = {
    "phone": re.compile(r"(?<![0-9A-Za-z+-])\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?![0-9A-Za-z])"),
    "iban": re.compile(r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])"),
    "ssn": re.compile(r"(?<![0-9A-Za-z-])[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}(?![0-9A-Za-z-])"),
}
_SPELLED = re.compile(r" ?(?:\(at\)|\[at\]| at ) ?[A-Za-z0-9-]+(?: ?(?:\(dot\)|\[dot\]| dot ) ?[A-Za-z0-9-]+)+", re.I)

#: Words before a span that speak for or against personal data, in English, German, French and Spanish.
_CUES = [set(words.split()) for words in (
    """phone tel telephone call mobile cell fax ring dial text telefon handy mobil rufnummer anrufen kontakt contact téléphone tél portable
    appeler appelez joindre teléfono tfno móvil llame llamar contacto""",
    "mail email write address reach courriel correo schreiben écrire escribir",
    "ssn social security insurance taxpayer sozialversicherung sécurité seguridad",
    "iban account bank konto compte cuenta transfer überweisung virement",
    """order invoice isbn part version page ticket model score serial item ref no id code bestellung rechnung seite artikel commande facture
    référence pedido factura página artículo since until from year jahr année año""")]
_WORDS = re.compile(r"[^\W\d_]+")
_DATE = re.compile(r"(?:(?:19|20)[0-9]{2}[-./ ]?[01]?[0-9][-./ ]?[0-3]?[0-9]|[0-3]?[0-9][-./ ][0-3]?[0-9][-./ ](?:19|20)[0-9]{2})(?![0-9])")


def proposals(text: str) -> list[Span]:
    """Every span that a generous pattern proposes; they may overlap."""
    found = []
    if _DIGIT.search(text):
        found = [(kind, *m.span()) for kind, pattern in _PROPOSED.items() for m in pattern.finditer(text)]
    for m in _SPELLED.finditer(text):
        start = m.start()
        while start > max(0, m.start() - 64) and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            found.append(("email", start, m.end()))
    return found


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span; of the cue words before it, the nearest counts."""
    kind, start, end = span
    own, line = text[start:end], text[max(0, start - 50):start].lower().rsplit("\n", 1)[-1]
    cue = next((at for word in reversed(_WORDS.findall(line)[-6:]) for at, cues in enumerate(_CUES) if word in cues), None)
    digits = _digits(own)
    groups = re.findall(r"[0-9]+", own)
    sizes = [len(group) for group in groups] or [0]
    checked = "".join(str(int(c, 36)) for c in (own[4:] + own[:4]) if c.isalnum()) if kind == "iban" else ""
    around = text[max(0, start - 2):start] + text[end:end + 2]
    return [float(x) for x in (
        *(kind == k for k in KINDS), len(digits), len(groups), sizes[-1], max(sizes), "(" in own, digits[:1] == "0",
        bool(_DATE.match(own)), all(len(group) == 4 and group[:2] in ("19", "20") for group in groups),
        sizes[-3:] == [3, 3, 4], len(groups) > 1 and sizes[0] <= 3 and set(sizes[1:]) == {3},
        bool(checked) and int(checked) % 97 == 1, "[" in own or "(at)" in own.lower(),
        bool(_DIGIT.search(around)), *(cue == at for at in range(len(_CUES))))]


#: Words before a value in two sets of sentences, one to learn from and one to set thresholds on: what asks
#: for each kind of personal data, what speaks of other numbers, and what says nothing.
_LEADS = [
    {"phone": ["call me on", "phone:", "tel", "my mobile number is", "fax", "telefon", "appelez le", "kontakt", "llame al"],
     "email": ["write to", "mail", "contact", "reach me:"], "iban": ["iban", "transfer to account", "bank:", "konto"],
     "ssn": ["ssn", "social security number", "taxpayer"],
     "other": ["order", "invoice no", "isbn", "part", "version", "page", "score of", "bestellung", "facture", "phone order"],
     "none": ["and then", "it was", "ann,", "the number", "in", "we saw"]},
    {"phone": ["dial", "cell,", "ring us at", "handy:", "tél.", "móvil", "contact ann,", "rufnummer"],
     "email": ["email", "courriel", "send mail to", "address:"], "iban": ["to my account", "compte", "pay the bank at", "cuenta"],
     "ssn": ["insurance no", "social security:", "sozialversicherung"],
     "other": ["ticket", "model", "serial", "item", "ref", "rechnung", "pedido", "call about invoice"],
     "none": ["peter:", "there were", "about", "with", "a total of", "so"]},
]


def _examples(rng: random.Random, n: int, leads: dict[str, list[str]]) -> Iterator[tuple[str, str, bool]]:
    """Sentences with a made-up value each, the value's kind, and whether it is personal data."""
    def number(*sizes, mark="-", first="123456789"):
        digits = rng.choice(first) + "".join(rng.choices("0123456789", k=sum(sizes) - 1))
        return mark.join(digits[sum(sizes[:at]):sum(sizes[:at + 1])] for at in range(len(sizes)))

    def iban(valid):
        country, code, size = rng.choice([("DE", "131400", 18), ("NO", "232400", 11)])
        body = number(size)
        return f"{country}{98 - int(body + code) % 97 if valid else rng.randint(2, 98):02d}{body}"

    def date():
        parts = [str(rng.randint(1950, 2049)), f"{rng.randint(1, 12):02d}", f"{rng.randint(1, 28):02d}"]
        return rng.choice("-./ ").join(parts if rng.random() < 0.5 else parts[::-1])

    for _ in range(n):
        kind, about = rng.choice(["phone", "phone", "phone", "email", "iban", "ssn"]), rng.choice(["own", "own", "other", "none"])
        personal = about == "own"
        if kind == "phone":
            written = [f"({number(3)}) {number(3, 4)}", number(3, 3, 4, mark=rng.choice("-. ")), "1-" + number(3, 3, 4),
                       number(4, 7, mark=rng.choice("/ -"), first="0"), number(5, 6, mark=" ", first="0"), number(3, 7, mark=" ", first="0"),
                       number(2, 2, 2, 2, 2, mark=rng.choice(" ."), first="0"), number(10, first="0"), number(11, first="0")]
            bare = [number(10), number(3, 2, 2, 2, mark=" "), number(4, 6, mark=" "), number(2, 3, 2, 2, mark=" ")]
            numeral = [date(), date(), " ".join(str(rng.randint(1900, 2049)) for _ in range(rng.randint(2, 4))), number(3, 3, 3, mark=rng.choice(" .")),
                       number(1, 3, 3, mark=rng.choice(" .")), "978-" + number(1, 2, 6, 1), number(2, 2, 2, 2, mark=" ")]
            # Some formats are numbers to call wherever they stand, some only where a word says so, and some never.
            value, personal = rng.choice([(rng.choice(written), about != "other"), (rng.choice(bare), personal), (rng.choice(numeral), False),
                                          (number(rng.randint(7, 9)), False)] if about != "own" else
                                         [(rng.choice(written), True), (rng.choice(bare), True), (rng.choice(numeral), False)])
        elif kind == "ssn":
            value = number(3, 2, 4)
        elif kind == "iban":
            value = iban(personal)
        else:
            value = "jo.doe" + rng.choice([" at ", " (at) ", " [at] "]) + "example" + rng.choice([" dot ", " (dot) "]) + "com"
            if not personal:
                value = "we met at noon dot then"
        lead = rng.choice(leads[kind if about == "own" else about])
        yield f"{rng.choice(['so', 'please', 'the', 'and'])} {lead} {value} {rng.choice(['today', 'or', 'for it', ''])}", \
            kind, personal


@lru_cache(maxsize=1)
def span_model(precision: float = 0.98) -> tuple[BoostedTrees, dict[str, float]]:
    """The boosted trees and, for each kind, the lowest probability with the wanted precision on sentences with other words."""
    rng = random.Random(11)
    learned, held_out = ([(features(text, span), span[0], personal and span[0] == kind)
                          for text, kind, personal in _examples(rng, 3000, leads) for span in proposals(text)] for leads in _LEADS)
    model = BoostedTrees(np.array([r[0] for r in learned]), np.array([r[2] for r in learned], float))
    thresholds = {}
    for kind in {r[1] for r in held_out}:
        held = sorted(((model.probability(r[0]), r[2]) for r in held_out if r[1] == kind), reverse=True)
        right, thresholds[kind] = 0, 1.1
        for seen, (chance, personal) in enumerate(held, 1):
            right += personal
            if right >= precision * seen:
                thresholds[kind] = max(chance, 0.5)
    return model, thresholds


def personal_spans(text: str | None, model: BoostedTrees, thresholds: dict[str, float]) -> tuple[list[Span], list[Span]]:
    """Spans found by format alone, and these with the ones that the trees select.

    Of overlapping proposals the likeliest stays; none overlaps a formatted span.
    """
    text = text or ""
    base, proposed = formatted(text), proposals(text)
    if not proposed:
        return base, base
    chosen, taken = list(base), bytearray(len(text))
    for _, start, end in base:
        taken[start:end] = b"x" * (end - start)
    for chance, (kind, start, end) in sorted((-model.probability(features(text, span)), span) for span in proposed):
        if -chance >= thresholds.get(kind, 1.1) and not any(taken[start:end]):
            chosen.append((kind, start, end))
            taken[start:end] = b"x" * (end - start)
    return base, by_place(chosen)


def redact(text: str, spans: list[Span]) -> str:
    """``text`` with each span, or run of overlapping spans, replaced by the kind of its first: ``[EMAIL]``."""
    parts, done = [], 0
    for kind, start, end in spans:
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join(parts) + text[done:]


_SPANS = "array<struct<kind:string,start:int,end:int>>"


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``formatted_spans`` and ``personal_spans``, both by start and then kind.

    Starts and ends count code points, ends exclusive.  The second column holds
    all of the first and what the trees add.  NULL and empty texts have none.
    Input columns of these names are replaced; repeated rows are searched alike.
    """
    model = span_model()
    return add_columns(docs, [text], f"formatted_spans {_SPANS}, personal_spans {_SPANS}",
                       lambda: lambda value: tuple([dict(zip(("kind", "start", "end"), s)) for s in spans]
                                                   for spans in personal_spans(value, *model)))


def redact_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by its kind in brackets; NULL stays NULL."""
    model, clean = span_model(), unused_name(docs, "redacted")
    done = add_columns(docs, [text], f"{clean} string", lambda: lambda value: (
        None if value is None else redact(value, personal_spans(value, *model)[1]),))
    return done.select(*(F.col(clean).alias(c) if c == text else c for c in docs.columns))


def listed(spans: str) -> F.Column:
    """An array of spans as text: ``kind:start:end`` of each, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def count_of(spans: str, kind: str) -> F.Column:
    """How many spans of an array have a kind."""
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data in every document: counts by format, a digest of these spans, and all spans."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    counts = [count_of("formatted_spans", kind) for kind in ("email", "ip", "card", "phone")]
    return find_personal_data(docs).select(
        "doc_id", *counts, F.sha2(listed("formatted_spans"), 256).alias("base_sha256"),
        listed("personal_spans").alias("spans"))
