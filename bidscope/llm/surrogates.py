"""Personal data replaced by invented data of the same kind.

E-mail and IP addresses, phone, identity, card and account numbers, secrets and names after
a title or an introduction are found by their form. Each distinct value gets one surrogate for
the whole corpus, made from a secret key, so mentions of the same person or account still belong
together. A full name that one text introduces is replaced in all texts that have it. A surrogate
keeps the format, the script, the letter case, valid check digits and, for names, the gender.
Values whose surrogates would collide, with each other or with a real value, get new ones.
"""

from __future__ import annotations

import hashlib
import hmac
import re
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidscope.llm.blocks import stored, text_blocks

# Titles that show a name and its gender.
TITLES = {
    "f": "Mrs Ms Miss Madam Frau Mme Mlle Sra Srta Señora Г-жа Госпожа",
    "m": "Mr Sir Herr Monsieur Sr Señor Г-н Господин",
}
# Titles and introductions that say nothing about gender.
INTRODUCTIONS = "Dr|Prof|Professor|Doctor|Доктор|[Mm]y name is|[Ii]ch heiße|[Jj]e m'appelle|[Mm]e llamo|[Мм]еня зовут"
GIVEN = {
    ("f", "latin"): "Alma Clara Dora Edith Flora Greta Helen Irene Julia Klara Laura Maria Nora Olivia Paula Rosa Sofia Vera",
    ("m", "latin"): "Albert Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Karl Leo Martin Nils Oscar Paul Robert Simon",
    ("f", "cyrillic"): "Алла Вера Галина Дарья Елена Жанна Зоя Инна Клара Лидия Мария Нина Ольга Полина Раиса София",
    ("m", "cyrillic"): "Антон Борис Вадим Глеб Денис Егор Захар Игорь Кирилл Лев Марк Никита Олег Павел Роман Семён",
}
SYLLABLES = {
    "latin": "bar ben cor dal den far gar hol kel lan mar mon nor pel ran ros sal tor val wen".split(),
    "cyrillic": "бар бел вор гор дал дер жар зор кал кор лан мар мел нар пол рад сол тор чер шал".split(),
}
SURNAME_ENDS = {("f", "cyrillic"): "ова", ("m", "cyrillic"): "ов", ("f", "latin"): "son", ("m", "latin"): "son"}

_WORDS = {g: "|".join(t.split()) for g, t in TITLES.items()}
_CAPITAL = r"[^\W\d_a-zа-яёà-ÿß]"
_NAME = rf"{_CAPITAL}(?:[^\W\d_]|['’-](?={_CAPITAL}))+"
_END = r"(?![\w-]|[ ]\d)"
_FOUND = re.compile("|".join([
    r"(?P<email>[\w.+-]+@[\w-]+(?:\.[\w-]+)+)",
    r"(?P<ip>(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d))",
    # All eight groups, or fewer with a gap between two colons.
    r"(?P<ipv6>(?<![\w:])(?:(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
    r"|(?=[a-fA-F:]*\d)(?:[\da-fA-F]{1,4}:){1,6}(?::[\da-fA-F]{1,4}){1,6})(?![\w:]))",
    # With a country or area code that is marked as such; or as written within the United States, France, and Germany or Britain.
    r"(?P<phone>(?<!\w)(?:\+\d{1,3}[ .-]?)?\(\d{2,5}\)[ .-]?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|\+\d{1,3}(?:[ .-]?\d{2,4}){3,5}(?!\d)"
    rf"|(?<![\w.-])(?:(?:1-)?\d{{3}}(?P<gap>[ .-])\d{{3}}(?P=gap)\d{{4}}|0\d(?:[ .-]\d\d){{4}}|0\d{{2,4}}[ /-]\d{{3,4}}[ -]?\d{{3,5}}){_END})",
    # Social security and national insurance numbers, Spanish identity cards.
    rf"(?P<identity>(?<![\w-])(?:\d{{3}}-\d\d-\d{{4}}|[A-Z]{{2}} ?\d\d ?\d\d ?\d\d ?[A-D]|[XYZ\d]\d{{7}}-?[A-Z]){_END})",
    r"(?P<account>\b[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?\b)",
    r"(?P<card>(?<![\w.])\d(?:[ -]?\d){12,18}(?![\w-]))",
    r"(?i:\b(?:token|secret|password|passwd|api[_-]?key|access[_-]?key)\b\s*[=:]\s*[\"']?)(?P<secret>(?=[\w+/-]*\d)[\w+/-]{12,})",
    rf"\b(?:(?P<f>{_WORDS['f']})|(?P<m>{_WORDS['m']})|{INTRODUCTIONS})\b\.?\s(?P<name>{_NAME}(?:[ ]{_NAME})?)",
]))
#: Every value above has a digit or an @, follows a title or is a full name.
_MAY_HOLD = rf"[\d@]|\b({_WORDS['f']}|{_WORDS['m']}|{INTRODUCTIONS})\b"
#: Two capitalised words in a row, at every place where such a pair begins.
_FULL_NAME = r"(?<![\p{L}\p{M}])(?=(\p{Lu}[\p{L}'’-]+ \p{Lu}[\p{L}'’-]*\p{L}))"


_KINDS = ("email", "ip", "ipv6", "phone", "identity", "account", "card", "secret")


def _guessed_gender(name: str) -> str:
    return "f" if name.lower().endswith(("a", "e", "а", "я")) else "m"


def find_entities(text: str) -> Iterator[tuple[int, int, str, str]]:
    """(start, end, kind, value) of each value to replace, in order; names give one for each word."""
    for found in _FOUND.finditer(text):
        if found["name"]:
            gender, at = "f" if found["f"] else "m" if found["m"] else "u", found.start("name")
            words = found["name"].split(" ")
            for i, word in enumerate(words):
                if i < len(words) - 1:
                    kind = f"given-{gender}"
                elif not re.search("[а-яё]", word.lower()):  # Only Cyrillic surnames differ by gender.
                    kind = "surname-m"
                else:
                    kind = f"surname-{_guessed_gender(word) if gender == 'u' else gender}"
                yield at, at + len(word), kind, word.lower()
                at += len(word) + 1
        else:
            kind = next(k for k in _KINDS if found[k])
            yield found.start(kind), found.end(kind), kind, found[kind].lower()


def _stream(key: bytes, *parts: object) -> Iterator[int]:
    n = 0
    while True:
        yield from hmac.new(key, "\0".join(map(str, (*parts, n))).encode(), hashlib.sha256).digest()
        n += 1


def make_surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """A lower-case stand-in for a lower-case value; further attempts give others, in the end longer ones."""
    noise = _stream(key, kind, value, attempt)
    if kind.startswith(("given", "surname")):
        script = "cyrillic" if re.search("[а-яё]", value) else "latin"
        gender = _guessed_gender(value) if kind[-1] == "u" else kind[-1]
        if kind.startswith("given") and attempt == 0:
            names = GIVEN[gender, script].lower().split()
            return names[next(noise) % len(names)]
        stem = "".join(SYLLABLES[script][next(noise) % 20] for _ in range(2 + attempt // 2))
        return stem + (SURNAME_ENDS[gender, script] if kind.startswith("surname") else "а" if script == "cyrillic" and gender == "f" else "")
    if kind == "ip":
        return ".".join(str(1 + next(noise) % 254) for _ in range(4))
    kept = 0
    if kind == "phone" and (prefix := re.match(r"\+\d{1,3}(?=\D)|0", value)):
        kept = prefix.end()
    elif kind == "account":
        kept = 2
    elif kind == "email":
        value, tail = value[: value.rindex(".")], value[value.rindex(".") :]
    hexadecimal = kind == "ipv6" or kind == "secret" and re.fullmatch("[0-9a-f]+", value)
    letters = "abcdef" if hexadecimal else "abcdefghijklmnopqrstuvwxyz"
    out = list(value[:kept])
    for c in value[kept:]:
        pool = "0123456789" if c.isdigit() else "абвгдежзиклмнопрстуфхцчшэюя" if "а" <= c <= "ё" else letters if c.isalpha() else c
        out.append(pool[next(noise) % len(pool)])
    out += [str(next(noise) % 10) for _ in range(max(0, attempt - 4))]
    made = "".join(out) + (tail if kind == "email" else "")
    if kind == "card" and _luhn(value) == 0:
        made = made[:-1] + "0"
        return made[:-1] + str(-_luhn(made) % 10)
    if kind == "account" and _remainder(value) == 1:
        return f"{made[:2]}{98 - _remainder(made[:2] + '00' + made[4:]):02d}{made[4:]}"
    return made


def _luhn(number: str) -> int:
    """The check sum of a card number; 0 for valid ones."""
    digits = [int(c) for c in reversed(number) if c.isdigit()]
    return (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10


def _remainder(account: str) -> int:
    """An international account number modulo 97; 1 for valid ones."""
    number = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97


def _like(surrogate: str, original: str) -> str:
    """The surrogate in the letter case of the original."""
    if original.isupper():
        return surrogate.upper()
    if original[:1].isupper() and not any(c.isdigit() or c == "@" for c in original):
        return "-".join(part.capitalize() for part in surrogate.split("-"))
    if len(surrogate) == len(original):
        return "".join(s.upper() if c.isupper() else s for s, c in zip(surrogate, original, strict=True))
    return surrogate


def _is_name(kind: Column) -> Column:
    return kind.rlike("^(given|surname)")


def assign_surrogates(values: DataFrame, key: str) -> DataFrame:
    """Distinct (kind, value) rows to (kind, value, surrogate), where no surrogate serves twice or is a real value.

    All names count as one kind here, so nobody's invented given name is someone else's surname.
    Of values that want the same surrogate, the first in order gets it; the others try again. A given
    name of unknown gender shares the surrogate of the same name with a known one.
    """
    secret = key.encode()

    def tries(attempt: int) -> Column:
        @F.pandas_udf("string")
        def make(kinds: pd.Series, names: pd.Series) -> pd.Series:
            return pd.Series([make_surrogate(k, v, secret, attempt) for k, v in zip(kinds, names, strict=True)], dtype=object)

        return make("kind", "value")

    found = values.select("kind", "value").distinct()
    known = found.filter("kind IN ('given-f', 'given-m')").groupBy("value").agg(F.min("kind").alias("known"))
    found = stored(found.join(known, "value", "left").select(
        "kind", "value", F.when(F.col("kind") == "given-u", F.col("known")).alias("known")))
    values = found.filter("known IS NULL").select(
        "kind", "value", F.when(_is_name(F.col("kind")), "name").otherwise(F.col("kind")).alias("space"))
    real = values.select("space", F.col("value").alias("surrogate"))
    open_, done, attempt = values, None, 0
    while True:
        tried = stored(open_.withColumn("surrogate", tries(attempt)))
        used = real if done is None else real.unionByName(done.select("space", "surrogate"))
        first = tried.groupBy("space", "surrogate").agg(F.min(F.struct("value", "kind")).alias("first"))
        won = stored(first.join(used, ["space", "surrogate"], "left_anti").select("first.kind", "first.value", "space", "surrogate"))
        done = won if done is None else done.unionByName(won)
        open_ = stored(open_.join(won, ["kind", "value"], "left_anti"))
        if open_.isEmpty():
            break
        attempt += 1
    same = found.filter("known IS NOT NULL").alias("f").join(
        done.alias("d"), (F.col("f.known") == F.col("d.kind")) & (F.col("f.value") == F.col("d.value"))).select("f.kind", "f.value", "surrogate")
    return done.select("kind", "value", "surrogate").unionByName(same)


def _entities_of(texts: DataFrame) -> DataFrame:
    """(text_hash, text) rows to (text_hash, kind, value, given_kind, given); surnames come with the given name before them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            hashes, rows = block.column(0), []
            for i, text in enumerate(block.column(1).to_pylist()):
                found, last = set(), (0, 0, "", "")
                for entity in find_entities(text):
                    _, _, kind, value = entity
                    full = kind.startswith("surname") and last[2].startswith("given") and last[1] + 1 == entity[0]
                    found.add((i, kind, value, *(last[2:] if full else (None, None))))
                    last = entity
                rows += found
            at, *columns = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [hashes.take(pa.array(at, pa.int64())), *(pa.array(c, pa.string()) for c in columns)],
                ["text_hash", "kind", "value", "given_kind", "given"])

    return texts.mapInArrow(run, "text_hash bigint, kind string, value string, given_kind string, given string")


def _full_names(texts: DataFrame, found: DataFrame) -> DataFrame:
    """(text_hash, kind, value) of the parts of every full name in ``found``, in all texts that have it."""
    people = stored(found.filter("given IS NOT NULL").select(
        F.concat_ws(" ", "given", "value").alias("full"), F.array(
            F.struct(F.col("given_kind").alias("kind"), F.col("given").alias("value")), F.struct("kind", "value")).alias("parts")).distinct())
    said = texts.select("text_hash", F.explode(F.array_distinct(F.transform(
        F.regexp_extract_all("text", F.lit(_FULL_NAME), F.lit(1)), F.lower))).alias("full"))
    return said.join(people, "full").select("text_hash", F.inline("parts"))


def _replace(text: str, surrogates: dict[tuple[str, str], str]) -> tuple[str, int]:
    """The text with surrogates, and how many; only the original text is searched."""
    names = {value: new for (kind, value), new in sorted(surrogates.items()) if kind.startswith(("given", "surname"))}
    # The same names without a title, written as names.
    bare = re.compile(rf"\b(?:{'|'.join(map(re.escape, names))})\b", re.I) if names else None
    out, at, n = [], 0, 0

    def plain(part: str) -> None:
        nonlocal n
        if bare:
            for found in [*bare.finditer(part)][::-1]:
                if found[0][0].isupper():
                    part = part[: found.start()] + _like(names[found[0].lower()], found[0]) + part[found.end() :]
                    n += 1
        out.append(part)

    for start, end, kind, value in find_entities(text):
        plain(text[at:start])
        out.append(_like(surrogates[kind, value], text[start:end]))
        at, n = end, n + 1
    plain(text[at:])
    return "".join(out), n


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text) rows to (doc_id, text, n_replaced), a row for each input row.

    Texts are matched with their values by content, so rows with NULL or repeated ids are treated
    like all others. Texts without a digit, a title or two capitalised words in a row are never
    shuffled; NULL texts stay NULL. The same key gives the same surrogates for the same corpus; an
    empty one is an error. Other columns are ignored.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    rows = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn("text_hash", F.xxhash64("text"))
    by_form = F.coalesce(F.col("text").rlike(_MAY_HOLD), F.lit(False))
    may_hold = by_form | F.coalesce(F.col("text").rlike(_FULL_NAME), F.lit(False))
    found = stored(_entities_of(rows.filter(by_form).select("text_hash", "text")).distinct())
    surrogates = stored(assign_surrogates(found, key))
    wanted = found.select("text_hash", "kind", "value").unionByName(_full_names(rows, found)).distinct()
    by_text = stored(wanted.join(surrogates, ["kind", "value"]).groupBy("text_hash").agg(
        F.collect_list(F.struct("kind", "value", "surrogate")).alias("pairs")))
    paired = rows.filter(may_hold).join(by_text, "text_hash", "left").select("doc_id", "pairs", "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            done = [
                _replace(text, {(p["kind"], p["value"]): p["surrogate"] for p in pairs}) if pairs else (text, 0)
                for pairs, text in zip(block.column(1).to_pylist(), block.column(2).to_pylist(), strict=True)]
            texts, counts = zip(*done, strict=True) if done else ((), ())
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(texts, pa.string()), pa.array(counts, pa.int64())], ["doc_id", "text", "n_replaced"])

    replaced = paired.mapInArrow(run, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text string, n_replaced bigint")
    return replaced.unionByName(rows.filter(~may_hold).select("doc_id", "text", F.lit(0).cast("bigint").alias("n_replaced")))
