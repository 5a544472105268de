"""Surrogates for personal data: each detected entity gets a replacement of its own kind.

A keyed permutation of all strings of one format (a Feistel network over digits and letters)
makes the replacement: digits stay digits, letters keep case and script, punctuation stays.
Being a permutation, it gives equal entities equal surrogates and different entities different
ones, in every document and on every machine, without a table of known entities; none stays as
it was. First names move within the list of their gender, and a name outside the lists never
lands in them. Each text is checked for two entities that share a surrogate.
"""

from __future__ import annotations

import hashlib
import math
import re

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from astrolake.llm.texts import kept_columns, map_texts

#: Common first names, by gender.
FIRST_NAMES = {
    "female": ("Alice Anna Barbara Carmen Claire Elena Emma Eva Hannah Helen Ingrid Isabel Jane Julia Karen "
               "Laura Linda Lucia Maria Marie Mary Nina Olivia Paula Rosa Ruth Sarah Sofia Susan Teresa").split(),
    "male": ("Albert Andreas Anton Carlos Charles Daniel David Diego Felix Frank George Hans Henry Jack James "
             "John Jose Juan Karl Louis Luis Mark Martin Michael Paul Peter Pierre Robert Thomas William").split(),
}
TITLES = {"female": ("Mrs.", "Ms.", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra."),
          "male": ("Mr.", "Herr", "Monsieur", "Señor", "Sr.")}
#: Alphabets that a letter stays in, upper case; lower case follows.
ALPHABETS = ("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ÄÖÜÉÈÊÀÂÇÑÁÍÓÚ")

#: First names of the lists, also in capitals.
KNOWN = "|".join(form for names in FIRST_NAMES.values() for n in names for form in (n, n.upper()))
#: Numbers run over spaces, but not into an address or another number that begins after one.
APART = r"(?! (?:(?:\d{1,3}\.){3}\d|\d{3}-\d{2,3}-\d{4}))"
ENTITIES = re.compile(
    r"(?P<email>(?<![\w.+-])[\w.+%-]++@[\w-]+(?:\.[\w-]+)+)"
    r"|(?P<secret>(?<![0-9A-Za-z])(?=[A-Fa-f]*\d)[0-9A-Fa-f]{32,}+(?![0-9A-Za-z]))"
    r"|(?P<iban>\b[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4}){3,7}(?:" + APART + r" ?[A-Z0-9]{1,3})?\b)"
    r"|(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))"
    r"|(?P<card>(?<![\d-])\d(?:" + APART + r"[ -]?\d){12,18}(?![\d-]))"
    r"|(?P<ssn>(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-]))"
    r"|(?P<phone>(?<![\w+])(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|\(\d{2,4}\)|\d{3})[ .-]\d{3,4}"
    r"(?:" + APART + r"[ .-]?\d{2,4}){1,3}(?!\w))"
    r"|(?P<name>\b(?:" + "|".join(re.escape(t) for g in TITLES.values() for t in g) + r") [^\W\d_a-z][^\W\d_]+(?: [^\W\d_a-z][^\W\d_]+)?)"
    r"|(?P<person>\b(?:" + KNOWN + r") [^\W\d_a-z][^\W\d_]+)")
#: A text without any of these holds no entity.
HINT = r"[0-9]{2}|[0-9]\.[0-9]|@|[0-9A-Fa-f]{32}|(Mrs?\.|Ms\.|Miss|Mme|Sra?\.|Frau|Herr|Madame|Monsieur|Señora?) |\b(" + KNOWN + ") "


#: Characters that are permuted together; longer strings change part by part.
PART = 128


class Permuter:
    """Keyed permutations of numbers and of strings of one format, without fixed points."""

    def __init__(self, key: str):
        self.key = hashlib.blake2b(key.encode()).digest()

    def _noise(self, tag: str, turn: int, half: int) -> int:
        seed = f"{tag}|{turn}|{half}".encode()
        return int.from_bytes(hashlib.blake2b(seed, key=self.key, digest_size=64).digest(), "big")

    def number(self, x: int, size: int, tag: str) -> int:
        """Another number below ``size``, one to one: scramble, step on, scramble back."""
        if size < 2:
            return x
        root = math.isqrt(size - 1) + 1

        def scramble(v: int) -> int:
            while True:
                a, b = divmod(v, root)
                for turn in range(4):
                    a, b = b, (a + self._noise(tag, turn, b)) % root
                v = a * root + b
                if v < size:
                    return v

        def back(v: int) -> int:
            while True:
                a, b = divmod(v, root)
                for turn in reversed(range(4)):
                    a, b = (b - self._noise(tag, turn, a)) % root, a
                v = a * root + b
                if v < size:
                    return v

        step = 1 + self._noise(tag, -1, size) % (size - 1)
        return back((scramble(x) + step) % size)

    def text(self, s: str, alphabet: str = "") -> str:
        """Another string with digits, letters, scripts and cases at the same places.
        ``alphabet`` replaces the usual one for every digit and letter."""
        if len(s) > PART:
            return "".join(self.text(s[i:i + PART], alphabet) for i in range(0, len(s), PART))
        value, size, places, shape = 0, 1, [], []
        for i, ch in enumerate(s):
            letters = alphabet if ch in alphabet else LETTERS.get(ch, "")
            if letters:
                value, size = value * len(letters) + letters.index(ch), size * len(letters)
                places.append((i, letters))
            shape.append(letters[0] + "*" if letters else ch)
        value = self.number(value, size, "".join(shape))
        out = list(s)
        for i, letters in reversed(places):
            value, k = divmod(value, len(letters))
            out[i] = letters[k]
        return "".join(out)


#: For every character that changes, the characters it may change to.
LETTERS = {c: letters for alphabet in ("0123456789", *ALPHABETS) for letters in (alphabet, alphabet.lower())
           for c in letters}


def check_digit(digits: str) -> int:
    """The digit that makes a card number valid after ``digits``."""
    doubled = (int(d) * (2 - i % 2) for i, d in enumerate(reversed(digits)))
    return -sum(d - 9 if d > 9 else d for d in doubled) % 10


def refill(form: str, characters: str) -> str:
    """``form`` with other ``characters`` in the place of its digits and letters."""
    new = iter(characters)
    return "".join(next(new) if c.isalnum() else c for c in form)


class Surrogates:
    """Replaces the entities of texts; equal keys give equal surrogates everywhere."""

    def __init__(self, key: str):
        self.permute = Permuter(key)
        self.gender = {n: g for g, names in FIRST_NAMES.items() for n in names}

    def word(self, name: str) -> str:
        """A name's replacement: from the same list, or as many letters of the same script. A name in
        capitals gets that of the usual spelling, in capitals."""
        if len(name) > 1 and name.isupper():
            return self.word(name.capitalize()).upper()
        own = self.gender.get(name)
        if own:
            names = FIRST_NAMES[own]
            return names[self.permute.number(names.index(name), len(names), own)]
        new = self.permute.text(name)
        while new in self.gender:
            new = self.permute.text(new)
        return new

    def of(self, kind: str, s: str) -> str:
        """The surrogate of an entity. Other ways to write one entity, such as the case of an address or
        the spaces in a number, stay ways to write one surrogate."""
        if kind == "email":
            plain = "".join(c.lower()[:1] for c in s)
            local, _, host = plain.rpartition("@")
            name, dot, top = host.rpartition(".")
            new = f"{self.permute.text(local)}@{self.permute.text(name)}{dot}{top}"
            return "".join(n.upper() if c.isupper() else n for n, c in zip(new, s))
        if kind == "ip":
            value = int.from_bytes(bytes(map(int, s.split("."))), "big")
            return ".".join(map(str, self.permute.number(value, 1 << 32, "ip").to_bytes(4, "big")))
        if kind == "secret":
            # Hex digits of the cases that the secret has.
            letters = "abcdef" * (s != s.upper()) + "ABCDEF" * (s != s.lower())
            return self.permute.text(s, "0123456789" + (letters or "abcdef"))
        if kind in ("name", "person"):
            title, names = s.split(" ", 1) if kind == "name" else ("", s)
            return " ".join((*[title][:len(title)], *(self.word(n) for n in names.split(" "))))
        country = re.match(r"\+\d{1,3}", s)[0] if s[0] == "+" else ""
        form = s[len(country):]
        plain = "".join(filter(str.isalnum, form))
        if kind != "card":
            return country + refill(form, self.permute.text(plain))
        # A valid number stays valid, an invalid one stays as far from valid.
        body = self.permute.text(plain[:-1])
        off = int(plain[-1]) - check_digit(plain[:-1])
        return refill(form, body + str((check_digit(body) + off) % 10))

    def replace(self, text: str) -> tuple[str, list[tuple[str, int, int]]]:
        """The text with surrogates, and (kind, start, end) of each entity in the old text."""
        found = [(m.lastgroup, m.start(), m.end()) for m in ENTITIES.finditer(text)]
        names = {n for kind, a, b in found if kind == "name" for n in text[a:b].split(" ")[1:]}
        # Without a title, a word that also stands in lower case may be no name.
        untitled = {n for kind, a, b in found if kind == "person" for n in text[a:b].split(" ")}
        names.update(n for n in untitled if not re.search(rf"\b{n.lower()}\b", text))
        if names:
            names |= {n.upper() for n in names}
            again = re.compile(r"\b(?:" + "|".join(map(re.escape, sorted(names, key=len, reverse=True))) + r")\b")
            taken = [(a, b) for _, a, b in found]
            free = iter([*taken, (len(text) + 1,) * 2])
            a, b = next(free)
            for m in again.finditer(text):
                while m.start() >= b:
                    a, b = next(free)
                if m.end() <= a:
                    found.append(("mention", m.start(), m.end()))
            found.sort(key=lambda x: x[1])
        parts, at, given = [], 0, {}
        for kind, a, b in found:
            old = text[a:b]
            new = self.word(old) if kind == "mention" else self.of(kind, old)
            while given.setdefault(new, old) != old:
                new = self.permute.text(new)
            parts += text[at:a], new
            at = b
        return "".join((*parts, text[at:])), found


def replace_entities(docs: DataFrame, key: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """``docs`` with surrogates in ``text`` and the new column ``entities`` (kind, start and
    end of each in the old text).

    Keeps ``doc_id`` and the columns named in ``keep``. A null text stays null and an empty one
    empty, both without entities; repeated rows get the same surrogates. The new column takes the
    place of a kept one of its name.
    """
    chosen, columns = kept_columns(docs, tuple(c for c in keep if c != "entities"))

    def make():
        surrogates = Surrogates(key)

        def run(batch):
            texts = batch.column(1)
            hinted = pc.fill_null(pc.match_substring_regex(texts, HINT), False)
            out, entities = texts.to_pylist(), [[] for _ in range(len(texts))]
            for i in pc.indices_nonzero(hinted).to_pylist():
                out[i], found = surrogates.replace(out[i])
                entities[i] = [{"kind": k, "start": a, "end": b} for k, a, b in found]
            return [batch.column(0), pa.array(out, pa.string()), *batch.columns[2:], entities]

        return run

    return map_texts(chosen, columns + ", entities array<struct<kind:string,start:int,end:int>>", make)
