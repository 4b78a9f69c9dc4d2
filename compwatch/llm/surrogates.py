"""Replace personal data by keyed surrogates of the same type and format.

Digits and letters are replaced by a keyed permutation of all strings of their length,
so different values stay different, equal values stay equal across all documents, and
punctuation, case and script remain. Each word of a name after a title stands for a
number; a keyed permutation of the numbers of about that size gives another one, which is
spelled in syllables. So no two names share a surrogate, however many there are. Given
names have an ending that tells the gender. Other mentions of a titled name in the same
text, in whole or in part and with or without a title, are replaced alike.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _small_letters(first: int, last: int) -> str:
    return "".join(c for c in map(chr, range(first, last + 1)) if c.islower())


EMAIL = re.compile(r"(?<![\w.%+-])[\w%+-]+(?:\.[\w%+-]+)*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", re.A)
NUMBER = re.compile(
    r"(?<![\w+])(?<!\d\.)(?=[+(\d])(?:"
    r"(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\w|\.\d)"
    r"|(?P<card>\d(?:[ -]?\d){12,18})(?!\w)"
    r"|(?P<phone>(?:\+?\d{1,3}[ .-])?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]?\d{3,4}|\+\d{8,15})(?!\w))", re.A)
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Г-н", "Г-жа")
#: A word that doesn't begin with a small letter.
WORD = re.compile(rf"[^\W\d_{_small_letters(0x61, 0x52F)}][^\W\d_]+")
NAME = re.compile(rf"\b({'|'.join(TITLES)})\.? ({WORD.pattern}(?:-{WORD.pattern})*(?: {WORD.pattern}(?:-{WORD.pattern})*)?)")
FEMALE = {"Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Г-жа"}
#: Syllables that surrogate names consist of, equally many in each script.
SYLLABLES = {
    "latin": [c + v for c in "bcdfghjklmnprstvwxz" for v in "aeiou"],
    "cyrillic": [c + v for c in "бвгджзклмнпрстфхцчш" for v in "аеиоу"],
}
#: Endings of given names by script and gender.
GIVEN_ENDINGS = {("latin", True): "lina", ("latin", False): "bert", ("cyrillic", True): "лина", ("cyrillic", False): "слав"}
#: Letters that a name may consist of, the script of its surrogate, and a last letter that tells these cases apart.
ALPHABETS = [
    (_small_letters(0x61, 0x7A), "latin", ""), (_small_letters(0x430, 0x451), "cyrillic", ""),
    (_small_letters(0x61, 0x17F), "latin", "n"), (_small_letters(0x430, 0x4FF), "cyrillic", "н"),
]
OTHER_LETTERS = ("latin", "s")
ROUNDS = 8


def _permuted(digits: list[int], radix: int, key: bytes, purpose: str) -> list[int]:
    """Keyed permutation of all strings of one length over ``radix`` signs: a Feistel network on their two halves."""
    if len(digits) < 2:
        shift = hmac.digest(key, f"{purpose}/{radix}".encode(), "sha256")[0]
        return [(digit + shift) % radix for digit in digits]
    left, right = digits[: len(digits) // 2], digits[len(digits) // 2 :]
    for turn in range(ROUNDS):
        text = f"{purpose}/{radix}/{turn}/{len(digits)}/{right}".encode()
        mask = int.from_bytes(hmac.digest(key, text, "sha512"), "big")
        value = 0
        for digit in left:
            value = value * radix + digit
        value = (value + mask) % radix ** len(left)
        moved = []
        for _ in left:
            value, digit = divmod(value, radix)
            moved.append(digit)
        left, right = right, moved[::-1]
    return left + right


def _same_format(text: str, key: bytes, purpose: str) -> str:
    """Permute the ASCII letters and the digits of a text, each kind as one string; case and other signs stay."""
    letters = iter(_permuted([ord(c) - 97 for c in text.lower() if "a" <= c <= "z"], 26, key, purpose))
    digits = iter(_permuted([int(c) for c in text if "0" <= c <= "9"], 10, key, purpose))
    signs = []
    for c in text:
        if c.isascii() and c.isalpha():
            sign = chr(97 + next(letters))
            signs.append(sign.upper() if c.isupper() else sign)
        else:
            signs.append(str(next(digits)) if "0" <= c <= "9" else c)
    return "".join(signs)


def _luhn(digits: list[int]) -> bool:
    return sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0


def _spelled_word(word: str, key: bytes, female: bool | None) -> str:
    """Surrogate of one word of a name; of a given name if the gender is told."""
    small, number = word.lower(), 0
    for letters, script, last in ALPHABETS:
        if all(c in letters for c in small):
            places, base = [letters.index(c) for c in small], len(letters)
            break
    else:
        (script, last), places, base = OTHER_LETTERS, [ord(c) for c in small], 0x110000
    for place in places:
        number = number * base + place + 1
    syllables, digits = SYLLABLES[script], []
    while number:
        number, digit = divmod(number, len(syllables))
        digits.append(digit)
    new = "".join(syllables[digit] for digit in _permuted(digits, len(syllables), key, "name")) + last
    new += "" if female is None else GIVEN_ENDINGS[script, female]
    return new.upper() if word.isupper() else new.title()


def _spelled(name: str, key: bytes, female: bool | None = None) -> str:
    return "-".join(_spelled_word(word, key, female) for word in name.split("-")) if name else ""


def surrogate(kind: str, text: str, key: bytes, female: bool = False) -> str:
    """Replacement of an entity; the same for every mention written alike."""
    if kind == "email":
        own, domain = text.lower().rsplit("@", 1)
        host, _, top = domain.rpartition(".")
        return f"{_same_format(own, key, 'user')}@{_same_format(host, key, 'host')}.{top}"
    if kind == "ip":
        value = int.from_bytes(bytes(map(int, text.split("."))), "big")
        bits = _permuted([value >> 16 >> 8, value >> 16 & 255, value >> 8 & 255, value & 255], 256, key, "ip")
        return ".".join(map(str, bits))
    if kind == "card":
        own = [int(c) for c in text if c.isdigit()]
        valid, digits = _luhn(own), _permuted(own, 10, key, "card")
        while _luhn(digits) != valid:
            digits = _permuted(digits, 10, key, "card")
        new = iter(digits)
        return "".join(str(next(new)) if c.isdigit() else c for c in text)
    if kind == "phone":
        country = re.match(r"\+\d{1,3}(?=[ .-])", text)
        kept = country.end() if country else 0
        return text[:kept] + _same_format(text[kept:], key, "phone")
    if kind == "given":
        return _spelled(text, key, female)
    given, space, family = text.rpartition(" ")
    return _spelled(given, key, female) + space + _spelled(family, key)


def names(text: str) -> Iterator[tuple[int, int, str, bool]]:
    """Names after a title: start, end, kind and whether the title is a woman's."""
    if any(title in text for title in TITLES):
        for match in NAME.finditer(text):
            yield *match.span(2), "name", match[1] in FEMALE


def mentions(text: str, titled: list[tuple[int, int, str, bool]]) -> list[tuple[int, int, str, bool]]:
    """Where the words of titled names stand in a text: a given name, a surname, or one after the other.

    A word that is both counts as a given name only before a surname. Capitals throughout are the same name.
    """
    given, family = {}, set()
    for start, end, _, female in titled:
        first, _, last = text[start:end].rpartition(" ")
        for word in WORD.findall(first):
            given.setdefault(word.lower(), female)
        family.update(word.lower() for word in WORD.findall(last))
    found = []
    for match in WORD.finditer(text):
        word, (start, end) = match[0].lower(), match.span()
        if word not in given and word not in family or start and text[start - 1].isalnum():
            continue
        if found:
            first, last, kind, female = found[-1]
            before, between = text[first:last].lower(), text[last:start]
            if between == "-" and word in (given if kind == "given" else family):
                found[-1] = first, end, kind, female
                continue
            if between == " " and word in family and all(part in given for part in before.split("-")):
                found[-1] = first, end, "name", given[before.split("-")[0]]
                continue
        found.append((start, end, "name", False) if word in family else (start, end, "given", given[word]))
    return found


def entities(text: str) -> list[tuple[int, int, str, bool]]:
    """All entities in order of their place; of overlapping ones, the first.

    Once a name stands after a title, its other mentions in the text are entities
    too, where no other entity is.
    """
    titled = list(names(text))
    found = [(*match.span(), match.lastgroup, False) for match in NUMBER.finditer(text)] + titled
    if "@" in text:
        found += [(*match.span(), "email", False) for match in EMAIL.finditer(text)]
    kept, at = [], 0
    for entity in sorted(found):
        if entity[0] >= at:
            kept.append(entity)
            at = entity[1]
    if not titled:
        return kept
    starts, more = [start for start, *_ in kept], []
    for entity in mentions(text, titled):
        before = bisect_left(starts, entity[1])
        if not before or kept[before - 1][1] <= entity[0]:
            more.append(entity)
    return sorted(kept + more)


def replaced(text: str, key: bytes) -> tuple[str, list[str]]:
    """The text with surrogates, and the kinds of its entities in order."""
    parts, kinds, at = [], [], 0
    for start, end, kind, female in entities(text):
        parts += [text[at:start], surrogate(kind, text[start:end], key, female)]
        kinds.append("name" if kind == "given" else kind)
        at = end
    return "".join([*parts, text[at:]]), kinds


def replace_personal_data(documents: DataFrame, secret: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Replace e-mail and network addresses, card and phone numbers and titled names in every text,
    the latter wherever the text mentions them.

    Returns ``doc_id``, ``text`` with surrogates, ``n_entities`` and ``kinds`` (of the
    entities, in order). The same ``secret`` gives the same surrogates. A null text stays null with no
    entities. Repeated rows and null ids each have their row; only the two named
    columns are read.
    """
    rows = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    key = hashlib.sha256(f"0/{secret}".encode()).digest()

    def replace(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = [(None, []) if text is None else replaced(text, key) for text in batch["text"]]
            yield pd.DataFrame({"doc_id": batch["doc_id"].array, "text": [text for text, _ in done],
                                "n_entities": [len(kinds) for _, kinds in done], "kinds": [kinds for _, kinds in done]})

    return rows.mapInPandas(replace, "doc_id long, text string, n_entities int, kinds array<string>")
