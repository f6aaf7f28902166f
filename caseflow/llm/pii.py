"""Surrogates for personal data: consistent stand-ins of the same kind and form.

One pattern finds entities in the whole text: e-mail and IP addresses, phone, card and identity
numbers and secret tokens. Names are found where they follow a title, and then replaced wherever
they stand in the same text, with or without the title; a text that gives a name no title anywhere
keeps it. A secret key determines each entity's surrogate, so the same entity gets the same one
wherever it stands and whatever its title, in the format in which it was written there. Given names
keep the gender that most of their titles tell; names keep their script. Different entities never
share a surrogate, and none equals an entity of the corpus: clashing ones are drawn again, and a
form too short to give all of its entities another one grows by a character each time.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caseflow.llm.tables import read_table, saved

KEY = "change this key for every release"

MALE_TITLES = "Mr|Mister|Sir|Herrn?|Monsieur|Señor|Sr|[Гг]осподин|г-н"
FEMALE_TITLES = "Mrs|Ms|Miss|Madam|Frau|Fräulein|Madame|Mme|Mademoiselle|Mlle|Señora|Sra|Señorita|Srta|[Гг]оспожа|г-жа"
OTHER_TITLES = "Dr|Dra|Doctora?|Doktor|Docteur|Prof|Professor|Professeur|Profesora?|Rev|Reverend|Capt|Captain|[Дд]октор|[Пп]рофессор"
TITLES = f"{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES}"
AFTER_TITLE = r"(?:\.\s{0,2}|\s{1,2})"
# Repeated groups are possessive: Java follows them in a loop, however long the text, not by recursion.
PARTICLES = r"(?:(?:von|van|vom|zu|der|den|de|del|della|di|da|du|la|le|el|y)\s)*+"
# Words that start the next sentence after an initial, as in "Mr. B. He left."
NO_NAMES = "He|She|It|They|We|You|The|This|But|And|In|On|At|Er|Sie|Es|Der|Die|Das|Il|Elle|Le|La|El|Ella|Он|Она"
NAME_PART = rf"(?!(?:{NO_NAMES}|{TITLES})(?!\p{{L}}))\p{{Lu}}(?:\.|[\p{{L}}'’-]+)"
# A title, or several, and in group 1 the whole name after it.
TITLED = (
    rf"(?<!\p{{L}})(?=[MSHFDPRCГгДдПп])(?=(?:{TITLES})[.\s])(?<!(?:{TITLES}){AFTER_TITLE})"
    rf"(?:(?:{TITLES}){AFTER_TITLE})++({PARTICLES}{NAME_PART}(?:\s?{PARTICLES}{NAME_PART})*+)"
)
BYTE = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Kind and pattern of each entity, the most specific first.
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}.-]*[\p{L}\p{N}-]\.\p{L}{2,}",
    "ip": rf"(?<![\d.]){BYTE}(?:\.{BYTE}){{3}}(?!\.?\d)",
    "phone": r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)|(?<![\d.-])(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}(?![\d-])",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<![\w.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?!\w)",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?(?!\w)",
    "secret": r"(?<!\w)(?:(?=[a-f]*\d)[0-9a-f]{32,128}|(?=[A-F]*\d)[0-9A-F]{32,128}|AKIA[0-9A-Z]{16}|(?:gh[pousr]_|sk-|xox[bap]-)[\w-]{16,})(?!\w)",
}
ENTITY = "|".join(KINDS.values())
# Every entity holds one of these; most texts hold none, and need no closer look.
HINT = rf"[@\d]|AKIA|gh[pousr]_|sk-|xox|(?:{TITLES})[.\s]"

HEX = "0123456789abcdef"
# An initial becomes another letter of its alphabet.
ALPHABETS = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "АБВГДЕЖЗИКЛМНОПРСТУФХЦЧШЩЭЮЯ", "ÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖØÙÚÛÜŚŠŽŻ"]
GIVEN = {
    "male latin": "Adam Bruno Carl David Emil Felix Georg Hugo Ivan Jonas Leo Martin Oscar Paul Simon Victor",
    "female latin": "Ada Berta Clara Diana Emma Flora Greta Helena Irene Julia Laura Maria Nora Olga Paula Sofia",
    "male cyrillic": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Фёдор",
    "female cyrillic": "Алла Вера Галина Дарья Ева Зоя Инна Кира Лидия Мария Нина Ольга Полина Раиса Софья Юлия",
}
SYLLABLES = {
    "latin": "bar den fel gor han kel lin mar nor pel ris sol tam ven wil zan",
    "cyrillic": "бар ден фел гор хан кел лин мар нор пел рис сол там вен вил зан",
}


def _kind(match: Column) -> Column:
    """The kind of an entity; names are told apart by their script alone."""
    kind = F.when(F.length(match) == 1, "initial").when(match.rlike(r"^\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    for name, pattern in reversed(KINDS.items()):
        kind = F.when(match.rlike(f"^(?:{pattern})$"), name).otherwise(kind)
    return kind


def _gender(before: Column, after: Column) -> Column:
    """What the title before a given name tells, from the text on both sides of it.

    A name is a given name if another one follows after a space.
    """
    others = rf"{AFTER_TITLE}(?:(?:{OTHER_TITLES}){AFTER_TITLE})*+$"
    told = F.when(before.rlike(rf"(?<!\p{{L}})(?:{FEMALE_TITLES}){others}"), "female").when(before.rlike(rf"(?<!\p{{L}})(?:{MALE_TITLES}){others}"), "male")
    return F.when(after == " ", told)


def _value(kind: Column, match: Column) -> Column:
    """What identifies an entity, however it is written."""
    bare = F.regexp_replace(F.lower(match), r"[^\p{L}\p{N}]", "")
    return F.when(kind == "phone", F.right(bare, F.lit(10))).when(kind.isin("card", "identity", "account"), bare).otherwise(F.lower(match))


def _chosen(words: str, stream: Column, last: Column, separator: str) -> Column:
    """The words that the digits 0 to ``last`` of ``stream`` choose."""
    listed = F.array(*map(F.lit, words.lower().split()))
    chosen = F.transform(F.sequence(F.lit(1), last + 1), lambda i: F.element_at(listed, F.instr(F.lit(HEX), F.substr(stream, i, F.lit(1)))))
    return F.array_join(chosen, separator)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once instead of anew for every character."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _surrogate(kind: Column, value: Column, gender: Column, attempt: Column, key: str) -> Column:
    """A surrogate for ``value`` in lower case; every attempt gives another."""
    seed = F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string"))
    stream = F.concat(*[F.sha2(F.concat(F.lit(str(i)), seed), 256) for i in range(2)])
    is_hexadecimal = (kind == "secret") & value.rlike("^[0-9a-f]+$")
    facts = F.struct(stream.alias("stream"), is_hexadecimal.alias("hexadecimal"))
    return _once(facts, lambda known: _drawn(kind, value, gender, attempt, known["stream"], known["hexadecimal"]))


def _drawn(kind: Column, value: Column, gender: Column, attempt: Column, stream: Column, hexadecimal: Column) -> Column:
    byte = lambda i: (F.conv(F.substring(stream, 2 * i + 1, 2), 16, 10).cast("int") % 254 + 1).cast("string")
    digits, letters = "0123456789012345", "abcdefghiklmnopr"

    def like(char: Column, place: Column) -> Column:
        drawn = F.substr(stream, place % 128 + 1, F.lit(1))
        return (
            F.when(hexadecimal, drawn)
            .when(char.rlike(r"\p{N}"), F.translate(drawn, HEX, digits))
            .when(char.rlike(r"\p{L}"), F.translate(drawn, HEX, letters))
            .otherwise(char)
        )

    # An e-mail address keeps its top-level domain, an account number its country.
    kept_end = F.when(kind == "email", F.regexp_extract(value, r"\.\p{L}+$", 0)).otherwise("")
    kept_start = F.when(kind == "account", F.left(value, F.lit(2))).otherwise("")
    inner = F.substr(value, F.length(kept_start) + 1, F.length(value) - F.length(kept_start) - F.length(kept_end))
    # A short form has few surrogates, and all may be taken: it grows after a few attempts.
    more = F.left(F.reverse(stream), F.greatest(attempt - F.floor(F.length(inner) / 3), F.lit(0)).cast("int"))
    grown = F.when(hexadecimal, more).when(inner.rlike(r"\p{L}"), F.translate(more, HEX, letters)).otherwise(F.translate(more, HEX, digits))
    drawn = F.concat(kept_start, grown, F.array_join(F.transform(F.split(inner, ""), like), ""), kept_end)
    for script, syllables in SYLLABLES.items():
        drawn = F.when(kind == script, _chosen(syllables, stream, attempt + 2, "")).otherwise(drawn)
        for told in ("male", "female"):
            # More names are joined to the first one when it is taken.
            drawn = F.when((kind == script) & (gender == told), _chosen(GIVEN[f"{told} {script}"], stream, attempt, "-")).otherwise(drawn)
    return F.when(kind == "ip", F.concat_ws(".", *[byte(i) for i in range(4)])).otherwise(drawn)


def _initial(letter: Column, key: str) -> Column:
    """Another letter for a capital, by moving its alphabet on, so different initials stay different.

    Letters of other alphabets stay.
    """
    for number, alphabet in enumerate(ALPHABETS):
        step = 1 + zlib.crc32(f"{number}|{key}".encode()) % (len(alphabet) - 1)
        letter = F.translate(letter, alphabet, alphabet[step:] + alphabet[:step])
    return letter


def surrogates(entities: DataFrame, key: str = KEY) -> DataFrame:
    """One different ``surrogate`` for each row (``kind``, ``value``, ``gender``) of ``entities``.

    Where surrogates clash with each other or with an entity of any kind, the first entity by value
    keeps its own, unless it is another entity, and the rest are drawn again.
    """
    taken = entities.select(F.col("value").alias("surrogate")).distinct()
    drawn = entities.select("kind", "value", "gender", F.lit(0).alias("attempt"))
    while True:
        new = _surrogate(F.col("kind"), F.col("value"), F.col("gender"), F.col("attempt"), key)
        drawn = saved(drawn.withColumn("surrogate", new), "surrogates")
        entity = F.struct("value", "kind")
        keepers = drawn.join(taken, "surrogate", "left_anti").groupBy("surrogate").agg(F.min(entity).alias("keeper"))
        judged = drawn.join(keepers, "surrogate", "left").withColumn("clash", ~entity.eqNullSafe(F.col("keeper")))
        if judged.where("clash").isEmpty():
            return drawn.select("kind", "value", "surrogate")
        drawn = judged.select("kind", "value", "gender", (F.col("attempt") + F.col("clash").cast("int")).alias("attempt"))


def _written(match: Column, kind: Column, surrogate: Column) -> Column:
    """``surrogate`` with the separators and capitals of ``match``.

    Letters and digits are lined up from the right, so a country code stays; a surrogate that has
    more of them than ``match`` begins with the others.
    """
    shouted = F.upper(match) == match
    bare = lambda text: F.split(F.regexp_replace(text, r"[^\p{L}\p{N}]", ""), "")
    separators = F.split(match, r"[\p{L}\p{N}]")

    def lined_up(own: Column, new: Column, shouted: Column) -> Column:
        more = F.size(new) - F.size(own)

        def symbol(char: Column, place: Column) -> Column:
            drawn = F.get(new, place + more)
            return F.coalesce(F.when(char.rlike(r"\p{Lu}") | shouted, F.upper(drawn)).otherwise(drawn), char)

        others = F.array_join(F.slice(new, F.lit(1), F.greatest(more, F.lit(0))), "")
        symbols = F.transform(own, symbol)
        written = F.array_join(F.zip_with(separators, symbols, lambda before, char: F.concat(before, F.coalesce(char, F.lit("")))), "")
        return F.concat(F.when(shouted, F.upper(others)).otherwise(others), written)

    symbols = F.struct(bare(match).alias("own"), bare(surrogate).alias("new"), shouted.alias("shouted"))
    aligned = _once(symbols, lambda known: lined_up(known["own"], known["new"], known["shouted"]))
    whole = F.when(shouted, F.upper(surrogate)).otherwise(F.initcap(surrogate))
    hyphenated = F.array_join(F.transform(F.split(whole, "-"), lambda part: F.when(shouted, part).otherwise(F.initcap(part))), "-")
    return F.when(kind == "ip", surrogate).when(kind.isin(*SYLLABLES), hyphenated).otherwise(aligned)


def entity_pattern(text: Column | str) -> Column:
    """The pattern of all entities in ``text``: the fixed kinds, and every mention of its titled names.

    Names are mentioned as they were written or in capitals; initials before them belong to them.
    """
    titled = F.array_join(F.regexp_extract_all(text, F.lit(TITLED), F.lit(1)), " ")
    words = F.array_distinct(F.regexp_extract_all(titled, F.lit(r"\p{Lu}\p{L}+"), F.lit(0)))
    names = F.array_join(F.array_distinct(F.concat(words, F.transform(words, F.upper))), "|")
    mention = F.concat(F.lit(r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})|(?<!\p{L})\p{Lu}(?=\.\s?(?:\p{Lu}\.\s?){0,3}(?:"), names, F.lit(r")(?!\p{L}))"))
    return F.concat(F.lit(ENTITY), F.when(names != "", mention).otherwise(""))


def cut_at_entities(text: Column | str) -> Column:
    """``text`` in parts: clear text and entities in turn, clear text first and last.

    Every entity is put between two marks in one search. A mark holds a checksum of the text, which the
    text itself cannot foresee.
    """
    text = F.col(text) if isinstance(text, str) else text
    mark = F.concat(F.lit("\x01"), F.xxhash64(text).cast("string"), F.lit("\x01"))
    found = F.regexp_replace(text, entity_pattern(text), F.concat(mark, F.lit("$0"), mark))
    return F.when(text.rlike(HINT), F.split(found, mark)).otherwise(F.array(text))


def found_entities(cut: DataFrame) -> DataFrame:
    """Every entity of the ``parts`` of each ``row``: ``place``, ``match``, ``kind``, ``value`` and ``gender``."""
    parts = F.col("parts")
    entity = lambda at: F.struct(at.alias("place"), F.get(parts, at).alias("match"), F.get(parts, at - 1).alias("before"), F.get(parts, at + 1).alias("after"))
    places = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
    each = cut.where(F.size(parts) > 1).select("row", F.inline(F.transform(places, entity)))
    kind = F.explode(F.array(_kind(F.col("match")))).alias("kind")
    named = each.select("row", "place", "match", "before", "after", kind)
    gender = F.when(F.col("kind").isin(*SYLLABLES), _gender(F.col("before"), F.col("after")))
    return named.select("row", "place", "match", "kind", _value(F.col("kind"), F.col("match")).alias("value"), gender.alias("gender"))


def replace_entities(docs: DataFrame, text: str = "text", count: str = "entities", key: str = KEY) -> DataFrame:
    """``docs`` with surrogates in ``text``, and the number of replaced entities in ``count``.

    Texts without entities, null and empty ones included, stay as they are, with a count of 0.
    Equal texts get equal results. A column that is already called ``count`` is replaced.
    """
    docs = docs.drop(count)
    others = [c for c in docs.columns if c != text]
    rest = F.struct(F.lit(0), *[F.col(f"`{c}`") for c in others]).alias("rest")
    cut = saved(docs.select(F.monotonically_increasing_id().alias("row"), rest, cut_at_entities(text).alias("parts")), "parts")
    entries = saved(found_entities(cut), "entities")
    told = lambda gender: F.count_if(F.col("gender") == gender)
    different = entries.where("kind <> 'initial'").groupBy("kind", "value").agg(
        F.when(told("female") > told("male"), "female").when(told("male") > 0, "male").alias("gender")
    )
    new = F.when(F.col("kind") == "initial", _initial(F.col("match"), key)).otherwise(_written(F.col("match"), F.col("kind"), F.col("surrogate")))
    written = (
        entries.join(surrogates(different, key), ["kind", "value"], "left")
        .select("row", F.struct("place", new.alias("new")).alias("entry")).groupBy("row").agg(F.array_sort(F.collect_list("entry")).alias("entries"))
    )
    whole = cut.where(F.size("parts") == 1).select("rest", F.get("parts", F.lit(0)).alias("text"), F.lit(0).alias("found"))
    part = lambda part, at: F.when(at % 2 == 0, part).otherwise(F.get("entries", ((at - 1) / 2).cast("int"))["new"])
    changed = cut.where(F.size("parts") > 1).join(written, "row").select(
        "rest", F.array_join(F.transform("parts", part), "").alias("text"), F.size("entries").alias("found")
    )
    columns = [F.col("text").alias(text) if c == text else F.col("rest").getField(c).alias(c) for c in docs.columns]
    return whole.unionByName(changed).select(*columns, F.col("found").alias(count))


def documents_without_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text with surrogates in place of personal data."""
    return replace_entities(read_table(spark, folder, "documents")).select("doc_id", "text", "entities")
