"""Personal data and secrets replaced by surrogates of the same kind.

Found are e-mail addresses, phone, card and social security numbers, IP addresses, names
after a title, and long keys. A name found so is also replaced where the same text repeats it
without the title; other names are not found. Each gets a replacement derived from a secret key and the
entity itself: the same entity has the same surrogate in every document, and nobody
without the key can link them. Numbers keep their format and cards a valid check digit,
names keep the gender of their title and their script.

Different entities must not share a surrogate, and no surrogate may equal a real entity.
A table of all distinct entities is checked for that, and those that clash get another
surrogate until none does.

Everything runs in built-in functions. Results for odd input: null and empty texts stay as
they are; repeated rows give repeated results; other columns pass through, except that
``n_entities`` is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from repscope.session import job_dir

MALE_TITLES = "Mr|Herr|Monsieur|Señor|Sr|г-н|Господин"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Mme|Madame|Mlle|Señora|Señorita|Sra|г-жа|Госпожа"
OTHER_TITLES = "Dr|Prof|Mx|Доктор"
TITLE = rf"(?:{MALE_TITLES}|{FEMALE_TITLES}|{OTHER_TITLES})\.?[  ]"

EMAIL = r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+"
ADDRESS = r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\d)"
SOCIAL = r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])"
CARD = r"(?<!\d)\d{4}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]\d{6}[ -]\d{4,5})(?!\d)"
#: Four groups of two digits with the same separator, so that a date with a time is no phone number.
PAIRS = r"(?:(?: \d{2}){4}|(?:\.\d{2}){4}|(?:-\d{2}){4}|\d{8})"
#: Numbers with a country code whose groups have two digits: +33 6 12 34 56 78, +34 612 34 56 78, +34 91 123 45 67.
ABROAD = rf"\+\d{{1,3}}[ .-]?(?:\(0\)[ .-]?)?(?:\d{PAIRS}|\d{{3}}(?:[ .-]\d{{2}}){{3}}|\d{{2}}[ .-]\d{{3}}(?:[ .-]\d{{2}}){{2}})(?!\d)"
#: Numbers without one: 06 12 34 56 78, 0151 23456789, (0151) 2345 6789, 015123456789, 612 34 56 78, 91 123 45 67.
NATIONAL = (
    rf"(?<![\d.,+-])(?:0[1-9]{PAIRS}|(?:\(0[1-9]\d{{1,3}}\) ?|0[1-9]\d{{1,3}}(?: ?[/-] ?| ))\d{{3,4}}[ -]?\d{{2,5}}(?:[ -]?\d{{2,4}})?|01[5-7]\d{{8,9}}"
    r"|[6-9]\d{2}(?: \d{2}){3}|[89]\d \d{3} \d{2} \d{2})(?!\d)"
)
PHONE = r"(?:\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})|(?<!\d)(?:\(\d{3}\)|\d{3}(?=[ .-])))[ .-]?\d{3,4}(?:[ .-]?\d{2,4}){1,2}(?!\d)"
SECRET = r"(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*\d)(?:AKIA[0-9A-Z]{16}(?![A-Za-z0-9_-])|[A-Za-z0-9_-]{32,})"
NAME = rf"(?<!\p{{L}}){TITLE}\p{{Lu}}[\p{{L}}'’-]+(?: \p{{Lu}}[\p{{L}}'’-]+)?"

#: A text without a match for this has no entity; most texts stop here.
HINT = rf"[0-9@]|(?:^|\P{{L}}){TITLE}\p{{Lu}}"
ENTITY = "|".join([r"(?<![\p{L}\p{N}._%+-])" + EMAIL, SECRET, ADDRESS, SOCIAL, CARD, ABROAD, PHONE, NATIONAL, NAME])

#: Sixteen given names for each gender and script, and the parts of family names.
GIVEN = {
    "latin_male": "Adam Bruno Carl David Emil Felix Hugo Ivan Jonas Leo Martin Noel Oscar Paul Simon Victor",
    "latin_female": "Ada Bianca Clara Diana Emma Flora Helena Irene Julia Laura Maria Nora Olivia Paula Sofia Vera",
    "latin_other": "Alex Andrea Chris Dominique Eden Francis Jean Kim Lee Luca Morgan Noa Robin Sam Sascha Toni",
    "cyrillic_male": "Антон Борис Виктор Глеб Денис Егор Иван Кирилл Лев Максим Никита Олег Павел Роман Семён Юрий",
    "cyrillic_female": "Алла Вера Галина Дарья Елена Жанна Зоя Инна Кира Лидия Мария Нина Ольга Раиса Софья Юлия",
    "cyrillic_other": "Женя Саша Валя Шура Слава Паша Никита Миша Тоша Сима Лёня Веня Гена Ася Рома Лёля",
}
SYLLABLES = {"latin": "ba be bo da de di ka ko la li ma mo na ra ro ta", "cyrillic": "ба бе бо да де ди ка ко ла ли ма мо на ра ро та"}
FAMILY_ENDS = {"latin_male": "ner", "latin_female": "ner", "latin_other": "ner", "cyrillic_male": "нов", "cyrillic_female": "нова", "cyrillic_other": "ненко"}


def entities(text: Column) -> Column:
    """All entities of a text in order; empty where there can be none."""
    return F.when(text.rlike(HINT), F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def kind(entity: Column) -> Column:
    return (
        F.when(entity.contains("@"), "email").when(entity.rlike(rf"^{TITLE}"), "name").when(entity.rlike(r"^\d{1,3}(\.\d{1,3}){3}$"), "address")
        .when(entity.rlike("[A-Za-z]"), "secret").when(entity.rlike(r"^\d{3}-\d{2}-\d{4}$"), "social").when(entity.rlike(rf"^(?:{CARD})$"), "card")
        .when(entity.rlike(r"^[A-Za-z0-9_-]{32,}$"), "secret").otherwise("phone")
    )


def core(entity: Column) -> Column:
    """What identifies an entity, however it is written: digits of numbers, lower-case addresses, names without title."""
    return (
        F.when(kind(entity).isin("phone", "card", "social"), F.regexp_replace(entity, r"\D", ""))
        .when(kind(entity) == "email", F.lower(entity)).when(kind(entity) == "name", F.concat(_gender(entity), F.lit(" "), F.regexp_replace(entity, rf"^{TITLE}", "")))
        .otherwise(entity)
    )


def _gender(entity: Column) -> Column:
    return F.when(entity.rlike(rf"^(?:{MALE_TITLES})\b"), "male").when(entity.rlike(rf"^(?:{FEMALE_TITLES})\b"), "female").otherwise("other")


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\n", F.lit(key), *parts), 256)


def _nibble(digest: Column, place: int) -> Column:
    return F.conv(F.substring(digest, place, 1), 16, 10).cast("int")


def _check_digit(digits: Column) -> Column:
    """The digit that makes a card number valid."""
    doubled = F.transform(F.split(F.reverse(digits), ""), lambda d, i: F.when(i % 2 == 0, d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)).otherwise(d.cast("int")))
    return ((10 - F.aggregate(doubled, F.lit(0), lambda a, b: a + b) % 10) % 10).cast("string")


def _name(key: str, found: Column, attempt: Column) -> Column:
    """Gender, given name (if ``found`` has one) and family name for the same of ``found``.

    Family names grow with each attempt, so that there are always enough of them."""
    gender, family = F.split_part(found, F.lit(" "), F.lit(1)), F.split_part(found, F.lit(" "), F.lit(-1))
    given = F.when(F.size(F.split(found, " ")) > 2, F.split_part(found, F.lit(" "), F.lit(2)))
    script = F.when(family.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    style = F.concat(script, F.lit("_"), gender)

    def pick(lists: dict[str, str], name: Column) -> Column:
        return F.element_at(F.create_map(*(x for k, v in lists.items() for x in (F.lit(k), F.array(*map(F.lit, v.split()))))), name)

    by_family, by_given = _digest(key, F.lit("family"), family, attempt), _digest(key, F.lit("given"), given, attempt)
    syllables = pick(SYLLABLES, script)
    parts = F.transform(F.sequence(F.lit(1), attempt.cast("int") + 5), lambda k: F.get(syllables, F.conv(F.substring(by_family, k, F.lit(1)), 16, 10).cast("int")))
    surname = F.concat(F.initcap(F.array_join(parts, "")), F.get(pick(FAMILY_ENDS, style), F.lit(0)))
    return F.concat_ws(" ", gender, F.when(given.isNotNull(), F.get(pick(GIVEN, style), _nibble(by_given, 1))), surname)


def surrogate_core(key: str, what: Column, found: Column, attempt: Column) -> Column:
    """The surrogate of an entity's core; ``attempt`` gives another one."""
    digest = _digest(key, what, found, attempt.cast("string"))
    digits = F.translate(digest, "abcdef", "258147")
    letters = F.translate(digest, "0123456789", "ghijklmnop")
    number = F.concat(F.left(found, F.lit(1)), F.substring(F.repeat(digits, F.lit(2)), F.lit(1), F.length(found) - 2))
    domain = F.translate(_digest(key, F.lit("domain"), F.split_part(found, F.lit("@"), F.lit(-1))), "0123456789", "ghijklmnop")
    return (
        F.when(what == "email", F.concat(F.left(letters, F.lit(12)), F.lit("@"), F.left(domain, F.lit(8)), F.lit(".example")))
        .when(what == "address", F.concat_ws(".", (F.conv(F.substring(digest, 1, 4), 16, 10).cast("int") % 223 + 1).cast("string"), *(F.conv(F.substring(digest, k, 2), 16, 10) for k in (5, 7, 9))))
        .when(what == "card", F.concat(number, _check_digit(number)))
        .when(what.isin("phone", "social"), F.concat(number, F.substring(digits, 64, 1)))
        .when(what == "name", _name(key, found, attempt.cast("string")))
        .otherwise(F.substring(F.repeat(F.when(found == F.upper(found), F.upper(digest)).otherwise(digest), F.ceil(F.length(found) / 64).cast("int")), F.lit(1), F.length(found)))
    )


def dress(entity: Column, what: Column, new: Column) -> Column:
    """The surrogate core in the format of the entity it replaces."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    placed = F.aggregate(
        F.split(entity, ""), start,
        lambda done, c: F.when(c.rlike(r"\d"), F.struct(F.concat(done["text"], F.substring(new, done["next"], F.lit(1))).alias("text"), (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))),
        lambda done: done["text"],
    )
    return (
        F.when(what.isin("phone", "card", "social"), placed)
        .when(what == "name", F.concat(F.regexp_extract(entity, rf"^{TITLE}", 0), F.regexp_replace(new, r"^\S+ ", ""))).otherwise(new)
    )


def clashing(docs: DataFrame, key: str, text_column: str) -> DataFrame | None:
    """Entities whose first surrogate clashes: ``core`` and the ``attempt`` that does not; None if there are none."""
    folder, spark = job_dir(docs.sparkSession, "surrogates"), docs.sparkSession
    entity = F.col("entity")
    table = (
        docs.select(F.explode(entities(F.col(text_column))).alias("entity")).distinct().select(kind(entity).alias("kind"), core(entity).alias("core")).distinct()
        .withColumn("attempt", F.lit(0))
    )
    number = 0
    while True:
        table.withColumn("surrogate", surrogate_core(key, F.col("kind"), F.col("core"), F.col("attempt"))).write.parquet(f"{folder}/{number}")
        table = spark.read.parquet(f"{folder}/{number}")
        shared = table.groupBy("kind", "surrogate").agg(F.min("core").alias("keeper"), F.count("*").alias("n")).where("n > 1").drop("n")
        real = table.select("kind", F.col("core").alias("surrogate")).withColumn("is_real", F.lit(True))
        judged = table.join(shared, ["kind", "surrogate"], "left").join(real, ["kind", "surrogate"], "left")
        clash = F.coalesce(F.col("is_real"), F.lit(False)) | F.coalesce(F.col("keeper") != F.col("core"), F.lit(False))
        if judged.where(clash).isEmpty():
            break
        table, number = judged.select("kind", "core", (F.col("attempt") + clash.cast("int")).alias("attempt")), number + 1
    return table.where("attempt > 0").select("core", "attempt") if number else None


def replace_entities(docs: DataFrame, key: str, text_column: str = "text") -> DataFrame:
    """``docs`` with all entities in the text replaced, and their number as ``n_entities``.

    Names repeated without their title are replaced too, but not counted."""
    text = F.col(text_column)
    again = clashing(docs, key, text_column)
    attempts = F.lit(None).cast("map<string,int>")
    if again is not None:  # few texts hold such an entity; they are told apart by their hash
        places = docs.select(F.sha2(text, 256).alias("_text"), F.explode(F.array_distinct(F.transform(entities(text), core))).alias("core")).distinct()
        found = places.join(again, "core").groupBy("_text").agg(F.map_from_entries(F.collect_list(F.struct("core", "attempt"))).alias("_attempts"))
        docs = docs.withColumn("_text", F.sha2(text, 256)).join(found, "_text", "left").drop("_text")
        attempts = F.col("_attempts")

    def new(entity: Column) -> Column:
        attempt = F.coalesce(F.element_at(attempts, core(entity)), F.lit(0))
        return dress(entity, kind(entity), surrogate_core(key, kind(entity), core(entity), attempt))

    def bare(name: Column) -> Column:
        return F.regexp_replace(name, rf"^{TITLE}", "")

    names = F.filter(F.array_distinct("_entities"), lambda e: kind(e) == "name")
    mentions = F.sort_array(F.transform(names, lambda e: F.struct(F.length(bare(e)).alias("size"), bare(e).alias("name"), bare(new(e)).alias("new"))), asc=False)
    between = F.aggregate(
        mentions, F.split(text, ENTITY, -1),
        lambda parts, m: F.transform(parts, lambda part: F.regexp_replace(part, F.concat(F.lit(r"(?<!\p{L})"), m["name"], F.lit(r"(?!\p{L})")), m["new"])),
    )
    joined = F.array_join(F.zip_with(between, F.transform(F.col("_entities"), new), lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return (
        docs.withColumn("_entities", entities(text)).withColumn(text_column, F.when(F.size("_entities") > 0, joined).otherwise(text))
        .withColumn("n_entities", F.greatest(F.size("_entities"), F.lit(0))).drop("_entities", "_attempts")
    )
