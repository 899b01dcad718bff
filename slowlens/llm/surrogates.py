"""Replace personal data in texts by keyed surrogates of the same type and format.

Everything here is a column expression or a join; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slowlens.llm.common import read_table
from slowlens.session import cut_lineage

#: Titles that make the capitalised words after them a name.
TITLES = ("Mr", "Mrs", "Ms", "Miss", "Herr", "Frau", "Monsieur", "Madame", "Señor", "Señora", "Господин", "Госпожа")
#: What is detected, in the order in which it is tried at each place of a text.
_OCTET = "(?:25[0-5]|2[0-4]\\d|1\\d\\d|[1-9]?\\d)"
#: Phone numbers without a country code: area code in brackets, North American, French, and others with a leading 0.
_HOME_PHONES = (
    "\\((?:\\d{3}\\) ?\\d{3}[ .-]?\\d{4}|0\\d{1,4}\\) ?\\d{2,4}(?:[ -]?\\d{2,4}){1,3})",
    "(?:1[ .-])?(?:\\d{3}-\\d{3}-|[2-9]\\d\\d\\.[2-9]\\d\\d\\.|[2-9]\\d\\d [2-9]\\d\\d[ -])\\d{4}",
    "0[1-9](?:(?: \\d\\d){4}|(?:\\.\\d\\d){4}|(?:-\\d\\d){4}|[ -]\\d{8}|[ -]\\d{4} \\d{4})",
    "0[1-9]\\d{1,3}[ /-]\\d{3,4}(?:[ -]?\\d{2,5}){1,2}",
)
#: Countries by the length of their account numbers (IBAN).
_IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU"}
_IBAN = "|".join(f"(?:{names})\\d\\d(?: ?[A-Z\\d]){{{size - 4}}}" for size, names in _IBAN_COUNTRIES.items())
PATTERNS = {
    "email": "(?<![\\p{L}\\p{N}._%+-])[\\p{L}\\p{N}._%+-]++@[\\p{L}\\p{N}-]++(?:\\.[\\p{L}\\p{N}-]++)++",
    "phone": "(?<![\\p{L}\\p{N}+])\\+\\d{1,3}[ .-]?\\(?\\d{2,4}\\)?(?:[ .-]?\\d{2,4}){2,4}(?!\\d)"
             f"|(?<![\\p{{L}}\\p{{N}}+])(?<!\\d[ ./-])(?:{'|'.join(_HOME_PHONES)})(?![ ./-]?\\d|\\p{{L}})",
    "ip": f"(?<![\\p{{L}}\\p{{N}}.])(?:{_OCTET}\\.){{3}}{_OCTET}(?!\\.?\\d)",
    "national": "(?<![\\p{L}\\p{N}-])\\d{3}-\\d{2}-\\d{4}(?![\\d-])",
    # At least eight digits, so that no words in capitals fit.
    "iban": f"(?<![\\p{{L}}\\p{{N}}])(?=[A-Z]{{2}}\\d\\d(?:[A-Z ]*\\d){{6}})(?:{_IBAN})(?![\\p{{L}}\\p{{N}}])",
    "number": "(?<![\\p{L}\\p{N}.])\\d(?:[ -]?\\d){12,18}(?![\\p{L}\\p{N}])",
    "secret": "(?<![\\p{L}\\p{N}])(?=[a-fA-F]*\\d)[0-9a-fA-F]{32,128}(?![\\p{L}\\p{N}])",
    "name": f"(?<![\\p{{L}}\\p{{N}}])(?:{'|'.join(TITLES)})\\.? "
            "\\p{Lu}\\p{Ll}+(?:[ -]\\p{Lu}\\p{Ll}+)?",
}
ANY = "|".join(PATTERNS.values())

#: Titles of men; all others in the name pattern are of women.
_MALE = "^(?:Mr|Herr|Monsieur|Señor|Господин)\\.? "
#: First names by script and gender, and syllables that family names are built from.
_FIRST = {
    ("latin", "m"): ["Adam", "Bruno", "Daniel", "Emil", "Felix", "Gabriel", "Hugo", "Jonas", "Leo", "Martin", "Oscar",
                     "Paul", "Robert", "Simon", "Thomas", "Victor"],
    ("latin", "f"): ["Alba", "Anna", "Clara", "Diana", "Elena", "Emma", "Eva", "Irene", "Julia", "Laura", "Maria",
                     "Nora", "Olivia", "Rosa", "Sara", "Vera"],
    ("cyrillic", "m"): ["Андрей", "Антон", "Борис", "Виктор", "Денис", "Егор", "Иван", "Кирилл", "Максим", "Олег",
                        "Павел", "Пётр", "Роман", "Сергей", "Тимур", "Юрий"],
    ("cyrillic", "f"): ["Алла", "Анна", "Вера", "Галина", "Дарья", "Елена", "Зоя", "Инна", "Ирина", "Лидия", "Мария",
                        "Нина", "Ольга", "Полина", "Софья", "Юлия"],
}
_SYLLABLES = {
    "latin": ["ba", "be", "do", "fa", "ga", "ka", "la", "lo", "ma", "mi", "na", "ra", "ri", "sa", "ta", "vo"],
    "cyrillic": ["ба", "бе", "до", "фа", "га", "ка", "ла", "ло", "ма", "ми", "на", "ра", "ри", "са", "та", "во"],
}
#: Attempts after which an entity without a free surrogate is an error.
ATTEMPTS = 40


def _kind(entity: Column) -> Column:
    # The combined pattern took the first alternative that fits, and each is anchored here on the whole entity.
    found = F.lit("name")
    for kind in reversed([k for k in PATTERNS if k != "name"]):
        found = F.when(entity.rlike(f"^(?:{PATTERNS[kind]})$"), F.lit(kind)).otherwise(found)
    return found


def _same(kind: Column, entity: Column) -> Column:
    """One spelling for all mentions of an entity: digits without their format, the rest in lower case."""
    return (F.when(kind.isin("phone", "national", "number"), F.regexp_replace(entity, "\\D", ""))
            .when(kind == "iban", F.regexp_replace(entity, " ", ""))
            .when(kind == "name", F.regexp_replace(entity, "\\. ", " ")).otherwise(F.lower(entity)))


def _keyed(key: str, *parts: Column) -> Column:
    """Hexadecimal keyed hash; the nested form keeps a known result from being extended."""
    inner = F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 256)
    return F.sha2(F.concat_ws("\x1f", F.lit(key), inner), 256)


def _digits(hexadecimal: Column) -> Column:
    """At least 32 decimal digits, almost evenly spread, from 64 hexadecimal ones."""
    return F.concat(*[F.substring(F.lpad(F.conv(F.substring(hexadecimal, i, 15), 16, 10), 18, "0"), -12, 12)
                      for i in (1, 16, 31, 46)])


def _pick(words: list[str], hexadecimal: Column, place: int) -> Column:
    return F.element_at(F.array(*[F.lit(w) for w in words]),
                        F.conv(F.substring(hexadecimal, place, 1), 16, 10).cast("int") + 1)


def _candidate(key: str, kind: Column, same: Column, attempt: int) -> Column:
    """The surrogate, in the common spelling, that an entity gets at an attempt."""
    h = _keyed(key, kind, same, F.lit(attempt))
    digits = _digits(h)
    ip = F.concat_ws(".", *[(F.conv(F.substring(h, i, 4), 16, 10).cast("int") % 254 + 1).cast("string") for i in (1, 5, 9, 13)])

    def name(script: str) -> Column:
        family = F.initcap(F.concat(*[_pick(_SYLLABLES[script], h, 10 + i) for i in range(3 + attempt // 2)]))
        first = F.when(same.rlike(_MALE), _pick(_FIRST[script, "m"], h, 1)).otherwise(_pick(_FIRST[script, "f"], h, 1))
        words = F.size(F.split(same, "[ -]"))
        return F.concat(F.substring_index(same, " ", 1), F.lit(" "), F.when(words > 2, F.concat(first, F.lit(" "), family)).otherwise(family))

    letters = F.translate(h, "0123456789", "GHJKLMNPQR")
    # An IBAN keeps its country, and letters and digits their places.
    iban = F.concat(F.substring(same, 1, 2), F.array_join(F.transform(F.sequence(F.lit(3), F.length(same)), lambda i: F.substring(
        F.when(F.substring(same, i, F.lit(1)).rlike("\\d"), digits).otherwise(F.upper(letters)), i, F.lit(1))), ""))
    # A phone keeps its first digit, with a country code that country's; a first digit that is not zero stays so.
    number = F.concat(F.when(kind == "phone", F.substring(same, 1, 1)).otherwise(
        F.when(same.startswith("0"), "0").otherwise((F.substring(digits, 40, 1).cast("int") % 9 + 1).cast("string"))),
        F.substring(digits, 1, 40))
    return (F.when(kind == "email", F.concat(F.lit("user."), F.substring(h, 1, 12), F.lit("@mail.example")))
            .when(kind == "ip", ip)
            .when(kind == "iban", iban)
            .when(kind == "secret", F.substring(F.concat(h, _keyed(key, h)), F.lit(1), F.length(same)))
            .when(kind == "name", F.when(same.rlike("\\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin")))
            .otherwise(F.substring(number, F.lit(1), F.length(same))))


def _formatted(kind: Column, entity: Column, surrogate: Column) -> Column:
    """A surrogate in the format of one mention: its separators, or its upper case."""
    def place(state: Column, char: Column) -> Column:
        taken = char.rlike("[A-Z\\d]")
        return F.struct(
            F.concat(state["text"], F.when(taken, F.substring(surrogate, state["next"], F.lit(1))).otherwise(char)).alias("text"),
            (state["next"] + taken.cast("int")).alias("next"))

    spaced = F.aggregate(F.split(entity, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("next")), place, lambda s: s["text"])
    upper = F.when(F.upper(entity) == entity, F.upper(surrogate)).otherwise(surrogate)
    dotted = F.when(entity.rlike("^\\p{L}+\\. "), F.regexp_replace(surrogate, "^(\\p{L}+) ", "$1. ")).otherwise(surrogate)
    return (F.when(kind.isin("phone", "national", "number", "iban"), spaced).when(kind.isin("secret", "email"), upper)
            .when(kind == "name", dotted).otherwise(surrogate))


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for each ``(kind, same)``, no two alike and none equal to a detected entity.

    All entities try their keyed candidate. Of those that want the same one,
    the smallest keeps it; the others, and those that hit a detected entity, go on to
    the next attempt. Usually one more round settles them.
    """
    entities = cut_lineage(entities.select("kind", "same").distinct(), "entities")
    real = entities.select("kind", F.col("same").alias("surrogate"))
    given, open_ = None, entities
    for attempt in range(ATTEMPTS):
        tried = open_.withColumn("surrogate", _candidate(key, F.col("kind"), F.col("same"), attempt))
        tried = tried.join(real, ["kind", "surrogate"], "left_anti")
        if given is not None:
            tried = tried.join(given, ["kind", "surrogate"], "left_anti")
        won = cut_lineage(tried.groupBy("kind", "surrogate").agg(F.min("same").alias("same")), "surrogates")
        given = won if given is None else given.unionByName(won)
        open_ = open_.join(won, ["kind", "same"], "left_anti")
        if open_.isEmpty():
            return given
        open_ = cut_lineage(open_, "unsettled")
    raise ValueError(f"some entities found no free surrogate in {ATTEMPTS} attempts")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """Replace e-mail and IP addresses, phone, identity and account numbers, secrets and titled names in ``text``.

    All columns and rows stay; ``n_chars``, if there, follows a changed text, and a column
    ``replaced`` counts the replacements. The same entity gets the same
    surrogate everywhere, whatever its format, and different entities get
    different ones. Surrogates depend on ``key``: digits keep their number and
    separators, names their title, gender and script. Texts without such data, null
    and empty ones stay as they are.

    Phone numbers have a country code after a +, or a national format with
    separators or brackets; digits in one run could be any number and stay. A
    phone number with and without its country code counts as two entities.
    """
    columns = [c for c in docs.columns if c != "replaced"]
    found = F.regexp_extract_all("text", F.lit(ANY), F.lit(0))
    # Cheap test first: every pattern has a digit, an @ or a title.
    docs = docs.select(*columns).withColumn("_found", F.when(F.col("text").rlike(
        "|".join(["[@\\d]", *TITLES])), found))
    some = F.coalesce(F.size("_found") > 0, F.lit(False))
    clean = docs.where(~some).drop("_found").withColumn("replaced", F.lit(0))
    touched = docs.where(some).withColumn("_name", F.xxhash64("text"))
    entity = touched.select("_name", F.explode(F.array_distinct("_found")).alias("entity")).distinct()
    entity = entity.withColumn("kind", _kind(F.col("entity")))
    entity = cut_lineage(entity.withColumn("same", _same(F.col("kind"), F.col("entity"))), "mentions")
    known = entity.join(assign_surrogates(entity, key), ["kind", "same"])
    pairs = known.groupBy("_name").agg(F.map_from_entries(F.collect_set(F.struct(
        "entity", _formatted(F.col("kind"), F.col("entity"), F.col("surrogate")).alias("new")))).alias("_new"))
    new = F.transform("_found", lambda e: F.element_at("_new", e))
    text = F.array_join(F.zip_with(F.split("text", ANY, -1), F.concat(new, F.array(F.lit(""))),
                                   lambda before, entity: F.concat(before, entity)), "")
    changed = touched.join(pairs, "_name").withColumn("text", text).withColumn("replaced", F.size("_found"))
    if "n_chars" in columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return clean.unionByName(changed.select(*columns, "replaced"))


def surrogate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with their personal data replaced.

    The key is the session's ``spark.slowlens.surrogateKey``; set a secret one
    to keep surrogates from being guessed.
    """
    key = spark.conf.get("spark.slowlens.surrogateKey", "slowlens")
    return replace_personal_data(read_table(spark, tables, "documents"), key)
