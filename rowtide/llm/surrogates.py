"""Replaces personal data with keyed surrogates of the same type and format, in DataFrame functions only.

Every e-mail address, phone or card number, IP address, and first name and surname
after a title, and the same names elsewhere in that text, gets one surrogate for the whole table, however a mention writes it, so
that mentions of one person still match and different ones stay different. Surrogates
come from a keyed hash. One that another entity already has, or that occurs as a
real entity, is drawn again from a larger space.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowtide.llm.tables import broadcast_up_to, saved

#: Titles before a name, by the gender they state.
TITLES = {
    "male": ["Mr", "Sir", "Herr", "Señor", "Monsieur", "Господин"],
    "female": ["Mrs", "Ms", "Miss", "Frau", "Fräulein", "Señora", "Señorita", "Sra", "Srta", "Madame", "Mademoiselle", "Mme", "Mlle", "Госпожа"],
    "neutral": ["Dr", "Prof", "Professor", "Доктор", "Профессор"],
}
TITLE = "(?:" + "|".join(t for ts in TITLES.values() for t in ts) + ")"
#: A capitalised word, also as in O'Neil and Smith-Jones, without a genitive 's.
NAME = r"(?:\p{Lu}['’])?\p{Lu}\p{L}+(?:-\p{Lu}\p{L}+)*"
#: First names that stand in for others, by gender and script.
FIRST_NAMES = {
    ("male", "latin"): ["Adam", "Bruno", "Daniel", "Felix", "Hugo", "Leon", "Martin", "Oscar"],
    ("female", "latin"): ["Alma", "Clara", "Diana", "Emma", "Irene", "Laura", "Marta", "Sofia"],
    ("neutral", "latin"): ["Alex", "Charlie", "Kim", "Noa", "Quinn", "Robin", "Sam", "Toni"],
    ("neutral", "cyrillic"): ["Валя", "Женя", "Мика", "Паша", "Саша", "Слава", "Тоня", "Шура"],
    ("male", "cyrillic"): ["Антон", "Борис", "Глеб", "Иван", "Лев", "Марк", "Олег", "Павел"],
    ("female", "cyrillic"): ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Нина", "Ольга"],
}
#: Sixteen syllables per script: one for each hexadecimal digit of a surname's hash.
SYLLABLES = {
    "latin": ["ba", "de", "fi", "go", "hu", "ka", "le", "mi", "no", "pu", "ra", "se", "ti", "vo", "wa", "ze"],
    "cyrillic": ["ба", "ве", "ги", "до", "жу", "за", "ке", "ли", "мо", "ну", "па", "ре", "си", "то", "фу", "ха"],
}
#: Country codes by the number of their digits; all others have three.
COUNTRY = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
#: Digits after the country code, where a country has one length. Other numbers have 8 to 15 digits in all.
NATIONAL_DIGITS = {"1": 10, "7": 10, "31": 9, "33": 9, "34": 9, "41": 9, "44": 10, "48": 9, "52": 10, "61": 9, "91": 10, "351": 9}
DIGIT = r"[ ./()-]{0,2}\d"
INTERNATIONAL = (
    r"(?:\+|00)(?:"
    + "|".join(rf"{code}(?: ?\(0\))?(?:{DIGIT}){{{n}}}" for code, n in NATIONAL_DIGITS.items())
    + rf"|(?!{'|'.join(NATIONAL_DIGITS)})[1-9](?:{DIGIT}){{7,14}})(?![\p{{L}}\p{{N}}])"
)
#: Numbers dialled within a country: a zero, then 8 digits or more in any grouping, but no date.
NATIONAL = r"\(?(?!\d\d[ /-]\d\d[ /-](?:19|20)\d\d)(?=0(?:[ ()/-]{0,3}\d){8})0[1-9]\d{0,3}\)?(?:[ /-]{1,3}\d{2,8}){1,5}(?![\p{L}\p{N}])"
PATTERNS = {
    "email": r"[\p{L}\p{N}._%+-]{1,64}@(?:[\p{L}\p{N}-]{1,63}\.)+[\p{L}]{2,24}",
    "ip": r"(?<![\p{L}\p{N}.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)",
    "card": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3})(?![\p{L}\p{N}])",
    "phone": rf"(?<![\p{{L}}\p{{N}}])(?:{INTERNATIONAL}|{NATIONAL})|" + r"(?<![\p{L}\p{N}])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]?\d{3}[ .-]\d{4}(?![\p{L}\p{N}])",
    "name": rf"(?<!\p{{L}}){TITLE}\.? (?!{TITLE}(?!\p{{L}})){NAME}(?: {NAME})?",
}
ENTITY = "|".join(PATTERNS.values())
#: Texts without any of these hold no entity.
HINT = rf"@|\d\.\d|\d{{4}}|(?:\+|00)[1-9]|0\d[ /-]|{TITLE}\.? \p{{Lu}}"
BROADCAST_ROWS = 500_000
#: Attempts after which numbers get more digits and IP addresses the longer format.
SAME_LENGTH_ATTEMPTS = 8


def pick(choices: list[str], digit: Column) -> Column:
    return F.get(F.array(*map(F.lit, choices)), digit % len(choices))


def number_shape(mention: Column) -> Column:
    """A number whose zeros that only tell how to dial are letters."""
    return F.replace(F.regexp_replace(mention, "^00(?=[1-9])", "oo"), F.lit("(0)"), F.lit("(o)"))


def identities(mention: Column) -> Column:
    """What a mention names, in normal form: a letter for the kind, a colon and the value."""
    digits = F.regexp_replace(number_shape(mention), "[^0-9]", "")
    number = F.concat(F.when(mention.rlike(r"^(?:\+|00[1-9])"), "n:+").otherwise("n:"), digits)
    words = F.split(F.lower(mention), " ")
    title = F.rtrim(F.substring_index(mention, " ", 1), F.lit("."))
    gender = F.when(title.isin(TITLES["male"]), "m:").when(title.isin(TITLES["neutral"]), "x:").otherwise("f:")
    surname = F.concat(F.lit("s:"), F.element_at(words, -1))
    first = F.concat(gender, F.get(words, F.lit(1)))
    return (
        F.when(mention.contains("@"), F.array(F.concat(F.lit("e:"), F.lower(mention))))
        .when(mention.rlike(f"^(?:{PATTERNS['ip']})$"), F.array(F.concat(F.lit("i:"), mention)))
        .when(mention.rlike("[0-9]"), F.array(number))
        .when(F.size(words) > 2, F.array(first, surname))
        .otherwise(F.array(surname))
    )


def drawn(identity: Column, key: str, attempt: int) -> Column:
    """The surrogate, in normal form, that the key gives to an identity at this attempt."""
    seed = F.sha2(F.concat_ws("\u0000", F.lit(key), F.lit(str(attempt)), identity), 256)
    kind, value = F.substring(identity, 1, 2), F.substr(identity, F.lit(3))
    longer = max(0, attempt - SAME_LENGTH_ATTEMPTS)

    def nibble(place: Column | int) -> Column:
        return F.conv(F.substr(seed, F.lit(place) + 1 if isinstance(place, int) else place + 1, F.lit(1)), 16, 10).cast("int")

    def byte(place: int) -> Column:
        return (nibble(place) * 16 + nibble(place + 1)).cast("string")

    # The country code stays, or else the first digit, which tells the issuer of a card.
    start = F.regexp_extract(value, rf"^(?:\+(?:{COUNTRY})|\d)", 0)
    places = F.sequence(F.lit(1), F.length(value) - F.length(start) + longer)
    digits = F.transform(places, lambda i: ((nibble(i % 64) + nibble((i + 31) % 64)) % 10).cast("string"))
    number = F.concat(start, F.array_join(digits, ""))
    letters = F.translate(F.substr(seed, F.lit(1), F.lit(12)), "0123456789", "ghijklmnop")
    email = F.concat(letters, F.lit("@"), F.translate(F.substr(seed, F.lit(20), F.lit(6)), "0123456789", "ghijklmnop"), F.lit(".example.org"))
    address = F.concat_ws(".", *[byte(p) for p in (0, 2, 4, 6)])
    if longer:
        address = F.concat(F.lit("2001:db8"), *[F.concat(F.lit(":"), F.substring(seed, p, 4)) for p in range(1, 25, 4)])

    script = F.when(value.rlike(r"\p{IsCyrillic}"), "cyrillic").otherwise("latin")
    first, last = F.lit(None).cast("string"), F.lit(None).cast("string")
    for name in SYLLABLES:
        male, female, neutral = (pick(FIRST_NAMES[gender, name], nibble(0)) for gender in TITLES)
        chosen = F.when(kind == "m:", male).when(kind == "x:", neutral).otherwise(female)
        # Each attempt adds a syllable, so that there are names for any number of people.
        coined = [pick(SYLLABLES[name], nibble(p % 64)) for p in range(1, 5 + attempt)]
        given = F.concat(F.lower(chosen), *(coined[: 2 * attempt]))
        first, last = F.when(script == name, given).otherwise(first), F.when(script == name, F.concat(*coined)).otherwise(last)
    return F.concat(
        kind, F.when(kind == "e:", email).when(kind == "i:", address).when(kind == "n:", number).when(kind == "s:", last).otherwise(first)
    )


def written_as(mention: Column, found: Column) -> Column:
    """The surrogates found for a mention's identities, in the mention's own format."""
    value = F.substr(F.get(found, F.lit(0)), F.lit(3))
    digits, shape = F.replace(value, F.lit("+"), F.lit("")), number_shape(mention)
    n_digits = F.length(F.regexp_replace(shape, "[^0-9]", ""))
    placed = F.transform(
        F.split(shape, ""),
        lambda c, i: F.when(
            c.rlike("[0-9]"), F.substr(digits, F.length(F.regexp_replace(F.substr(shape, F.lit(1), i + 1), "[^0-9]", "")), F.lit(1))
        ).otherwise(F.translate(c, "o", "0")),
    )
    number = F.concat(F.array_join(placed, ""), F.substr(digits, n_digits + 1))
    words = F.split(mention, " ")
    names = F.transform(
        found,
        lambda name, i: F.when(F.get(words, i + 1) == F.upper(F.get(words, i + 1)), F.upper(F.substr(name, F.lit(3)))).otherwise(
            F.initcap(F.substr(name, F.lit(3)))
        ),
    )
    kind = F.substring(F.get(found, F.lit(0)), 1, 2)
    return (
        F.when(kind == "e:", F.when(mention == F.upper(mention), F.upper(value)).otherwise(value))
        .when(kind == "i:", value)
        .when(kind == "n:", number)
        .otherwise(F.concat_ws(" ", F.get(words, F.lit(0)), F.array_join(names, " ")))
    )


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """entity and surrogate for distinct entities. Surrogates differ from each other and from all entities."""
    settled, waiting, attempt = None, entities, 0
    while settled is None or not waiting.isEmpty():
        tried = saved(waiting.withColumn("surrogate", drawn(F.col("entity"), key, attempt)), "surrogates-drawn")
        taken = entities.select(F.col("entity").alias("surrogate"))
        if settled is not None:
            taken = taken.unionByName(settled.select("surrogate"))
        # Of entities that drew the same surrogate the first keeps it.
        owners = tried.groupBy("surrogate").agg(F.min("entity").alias("entity")).join(taken, "surrogate", "left_anti")
        kept = saved(owners.select("entity", "surrogate"), "surrogates-kept")
        waiting = tried.join(kept, "entity", "left_anti").select("entity")
        settled, attempt = kept if settled is None else settled.unionByName(kept), attempt + 1
    return settled


def surrogates_of_mentions(mentions: DataFrame, key: str) -> DataFrame:
    """entity and surrogate for distinct mentions (entity), each in its own format."""
    named = saved(mentions.select("entity", F.posexplode(identities(F.col("entity"))).alias("place", "identity")), "surrogates-identities")
    known = surrogates(saved(named.select(F.col("identity").alias("entity")).distinct(), "surrogates-distinct"), key)
    found = named.join(known.withColumnRenamed("entity", "identity"), "identity").groupBy("entity")
    ordered = found.agg(F.sort_array(F.collect_list(F.struct("place", "surrogate")))["surrogate"].alias("found"))
    return ordered.select("entity", written_as(F.col("entity"), F.col("found")).alias("surrogate"))


def without_titles(mentions: Column) -> Column:
    """The names in mentions of people, one by one."""
    people = F.filter(mentions, lambda m: m.rlike(f"^{TITLE}\\.? "))
    return F.flatten(F.transform(people, lambda m: F.slice(F.split(m, " "), 2, 2)))


def rename(part: Column, names: Column, others: Column) -> Column:
    """Puts `others` in place of `names` wherever they stand alone in a part of a text."""
    bare = rf"(?<![\p{{L}}'’-]){NAME}"
    found = F.regexp_extract_all(part, F.lit(bare), 0)

    def other(word: Column) -> Column:
        new = F.get(others, (F.array_position(names, F.lower(word)) - 1).cast("int"))
        return F.coalesce(F.when(word == F.upper(word), F.upper(new)).otherwise(new), word, F.lit(""))

    return F.array_join(F.transform(F.split(part, bare, -1), lambda gap, i: F.concat(gap, other(F.get(found, i)))), "")


def replace_personal_data(docs: DataFrame, key: str, id_column: str = "doc_id") -> DataFrame:
    """One row per row of docs: id, text with surrogates, and n_entities replaced.

    The same key gives the same surrogates in every run over the same entities. Null texts
    stay null. A name that follows a title anywhere in a text is replaced in all of that text,
    even where it is an ordinary word at the start of a sentence; n_entities counts only
    mentions with a title. Ids may repeat or be null; other columns are ignored; an empty table
    gives an empty result.
    """
    rows = docs.select(docs[id_column].alias("id"), docs["text"])
    hinted = F.coalesce(F.col("text").rlike(HINT), F.lit(False))
    found = saved(
        rows.filter(hinted)
        .withColumn("entities", F.regexp_extract_all("text", F.lit(ENTITY), 0))
        .filter(F.size("entities") > 0)
        .select(F.xxhash64("text").alias("text_key"), F.array_distinct("entities").alias("entities"))
        .distinct(),
        "surrogates-entities",
    )
    mentions = found.select("text_key", F.explode("entities").alias("entity"))
    known = surrogates_of_mentions(mentions.select("entity").distinct(), key)
    by_text = saved(
        mentions.distinct()
        .join(known, "entity")
        .groupBy("text_key")
        .agg(F.map_from_entries(F.collect_list(F.struct("entity", "surrogate"))).alias("known")),
        "surrogates-by-text",
    )
    parts, entities = F.split("text", ENTITY, -1), F.regexp_extract_all("text", F.lit(ENTITY), 0)
    touched = rows.filter(hinted).withColumn("text_key", F.xxhash64("text"))
    touched = touched.join(broadcast_up_to(by_text, BROADCAST_ROWS), "text_key", "left")
    touched = touched.withColumns({"parts": parts, "entities": entities})
    new = F.transform("entities", lambda e: F.element_at("known", e))
    touched = touched.withColumns({"names": F.transform(without_titles(F.col("entities")), F.lower), "others": without_titles(new)})
    renamed = F.transform("parts", lambda p: rename(p, F.col("names"), F.col("others")))
    touched = touched.withColumn("parts", F.when(F.size("names") > 0, renamed).otherwise(F.col("parts")))
    replaced = touched.select(
        "id",
        F.when(
            F.col("known").isNotNull(),
            F.array_join(
                F.transform("parts", lambda p, i: F.concat(p, F.coalesce(F.element_at("known", F.get("entities", i)), F.get("entities", i), F.lit("")))),
                "",
            ),
        ).otherwise(F.col("text")).alias("text"),
        F.size("entities").cast("long").alias("n_entities"),
    )
    others = rows.filter(~hinted).withColumn("n_entities", F.lit(0).cast("long"))
    return replaced.unionByName(others).withColumnRenamed("id", id_column)
