"""Replacement of personal data by invented data of the same kind.

E-mail and IP addresses, phone, card, bank account and social security numbers, secrets and
names are found by pattern: names by a title or a common given name before them. Once a
name is known, its words are replaced wherever else they stand capitalised in that document. Each gets a replacement derived from a secret key, so the same person or number
is replaced alike in every document, whatever its spelling or spacing. Replacements keep
the format, the script, and the gender that a title tells. They are checked against each
other and against the real data: no two different originals share one, and none is itself
an original. Everything runs as built-in DataFrame functions.
"""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelens.llm.frames import read_table, saved

TITLES = {"f": ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Sra", "Госпожа", "Κυρία"], "m": ["Mr", "Herr", "Monsieur", "Señor", "Sr", "Господин", "Κύριος"]}
NEUTRAL_TITLES = ["Dr", "Prof"]
TITLE = r"(?:(?:" + "|".join(TITLES["f"] + TITLES["m"] + NEUTRAL_TITLES) + r")\.? )"
# Common given names, by which a name without a title is known, and the gender of one that no title tells.
COMMON_GIVEN = {
    "f": "Alice Amanda Amy Andrea Angela Anna Anne Barbara Carmen Carol Catherine Claire Deborah Elena Elizabeth Emily Emma Hannah Heather Helen Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Lucia Margaret Maria Marie Mary Michelle Monika Nancy Patricia Rachel Rebecca Sabine Sandra Sarah Sofia Sophie Stephanie Susan Ursula",
    "m": "Adam Alexander Andrew Anthony Antonio Benjamin Brian Carlos Charles Christopher Daniel David Edward Eric Francisco George Hans James Jason Javier Jean John Joseph José Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Nicolas Patrick Paul Peter Philippe Pierre Richard Robert Ronald Stefan Steven Thomas Timothy Uwe Walter William Wolfgang",
}
# A possessive ending is no part of a name.
INSIDE = r"(?:[\p{L}-]|['’](?!s\b))*"
NAME = r"\p{Lu}" + INSIDE + r"\p{Ll}"
CAPITALISED = r"(?<!\p{L})\p{Lu}" + INSIDE + r"\p{L}"
# Usual groupings of French, Spanish and German, Austrian or Swiss numbers. Nine digits in threes are
# an amount as often as a Spanish number, so those need the country code.
EUROPEAN_PHONES = [
    r"(?:\+33[ .-]?(?:\(0\) ?)?|0)[1-9](?:[ .-]\d\d){4}",
    r"(?:\+34[ .-]?)?(?:[6-9]\d\d(?:[ .-]\d\d){3}|9\d[ .-]\d{3}(?:[ .-]\d\d){2})",
    r"\+34[ .-]?[6-9]\d\d[ .-]?\d{3}[ .-]?\d{3}",
    r"(?:\+4[139][ .-]?(?:\(0\) ?)?|\(?0)[1-9]\d{1,3}\)?[ /-]\d{5,8}",
]
PATTERNS = {
    "email": r"(?<![A-Za-z0-9])[A-Za-z0-9][\w.+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![0-9A-Za-z])(?=[a-f]*[0-9])[0-9a-f]{32,64}(?![0-9A-Za-z])",
    "ip": r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\w)",
    "ipv6": r"(?<![\w:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|[0-9A-Fa-f]{3,4}:(?:[0-9A-Fa-f]{1,4}:){0,5}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "access-key": r"(?<!\w)(?:AKIA|ASIA)[0-9A-Z]{16}(?!\w)",
    "social": r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?![\w-])",
    "account": r"(?<!\w)[A-Z]{2}\d{2}(?: ?[0-9A-Z]{4}){3,7}(?: ?[0-9A-Z]{1,3})?(?!\w)",
    "card": r"(?<![\w.+-])\d{4}([ -]?)\d{4}\1\d{4}\1\d{4}(?![\w-])",
    "phone": r"(?<![\w.])(?:(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}|" + "|".join(EUROPEAN_PHONES) + r")(?![\w-])",
    "name": r"(?<!\p{L})(?=\p{Lu})(?:" + TITLE + "+" + NAME + "(?: " + NAME + "){0,2}|(?:" + "|".join(" ".join(COMMON_GIVEN.values()).split()) + ") " + NAME + "(?: " + NAME + ")?)",
}
# Nothing is found inside a word, so most places are passed over after one look.
ANY = "(?<![A-Za-z])(?:" + "|".join(x.replace(r"([ -]?)", "(?<gap>[ -]?)").replace(r"\1", r"\k<gap>") for x in PATTERNS.values()) + ")"
# Invented names by gender and script: given names, then syllables of surnames.
GIVEN = {
    "f": {"latin": "Anna Clara Emma Helen Julia Laura Maria Nora", "cyrillic": "Анна Вера Дарья Елена Ирина Мария Нина Ольга", "greek": "Άννα Ελένη Ειρήνη Ζωή Μαρία Νίκη Σοφία Χλόη"},
    "m": {"latin": "Adam Bruno Carl David Emil Felix Hugo Oscar", "cyrillic": "Антон Борис Виктор Иван Лев Олег Павел Юрий", "greek": "Άρης Γιάννης Κώστας Λουκάς Νίκος Παύλος Πέτρος Φώτης"},
}
SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we zi lu", "cyrillic": "ба де фи го ка ле ми но па ре си то ва ву зи лу", "greek": "βα δε φι γο κα λε μι νο πα ρε σι το ζα θε ξι λυ"}
HEX = "0123456789abcdef"


def words_list(text: str) -> Column:
    return F.array(*(F.lit(x) for x in text.split()))


def kind_of(value: Column) -> Column:
    return reduce(lambda other, kind: F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(other), reversed(list(PATTERNS)), F.lit(None).cast("string"))


def script_of(word: Column) -> Column:
    return F.when(word.rlike(r"\p{IsCyrillic}"), "cyrillic").when(word.rlike(r"\p{IsGreek}"), "greek").otherwise("latin")


def without_title(name: Column) -> Column:
    return F.regexp_replace(name, "^" + TITLE + "+", "")


def parts_of(kind: Column, value: Column) -> Column:
    """What a value refers to, as structs of role and identity; names have one per word, others one in all."""
    digits = F.regexp_replace(value, r"\D", "")
    european = value.rlike("^(?:" + "|".join(EUROPEAN_PHONES) + ")$")
    national = F.regexp_replace(F.regexp_replace(value, r"^\+(?:3[34]|4[139])", ""), r"^\D*0|\D", "")
    names = F.split(without_title(value), " ")
    given_f = F.array_contains(words_list(COMMON_GIVEN["f"]), names[0])
    female = value.rlike("^(?:" + "|".join(TITLES["f"]) + r")\b") | given_f & ~value.rlike("^(?:" + "|".join(TITLES["m"]) + r")\b")
    role = lambda word, k: F.concat(F.when(k == F.size(names) - 1, "surname").when(female, "given-f").otherwise("given-m"), F.lit("-"), script_of(word))
    single = lambda identity: F.array(F.struct(kind.alias("role"), identity.alias("identity")))
    return (
        F.when(kind == "name", F.transform(names, lambda word, k: F.struct(role(word, k).alias("role"), F.lower(word).alias("identity"))))
        .when(kind == "phone", single(F.when(european, national).otherwise(F.right(digits, F.lit(10)))))
        .when(kind.isin("card", "social", "account"), single(digits))
        .when(kind == "access-key", single(value))
        .otherwise(single(F.lower(value)))
    )


def invented(role: Column, identity: Column, attempt: Column, key: str) -> Column:
    """A replacement for an identity; another attempt gives another one."""
    code = F.sha2(F.concat_ws("|", F.lit(key), role, identity, attempt.cast("string")), 256)
    number = lambda start, most: F.conv(F.substring(code, start, 6), 16, 10).cast("long") % most
    digits = F.translate(code, "abcdef", "246813")
    syllables = lambda script: F.initcap(F.concat(*(F.element_at(words_list(SYLLABLES[script]), (number(1 + 6 * k, 16) + 1).cast("int")) for k in range(4))))
    given = lambda gender, script: F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda k: F.element_at(words_list(GIVEN[gender][script]), (F.conv(F.substring(code, k + 1, F.lit(1)), 16, 10).cast("int") % 8 + 1))), "-")
    # The last digit of a card number makes its checksum right.
    body = F.concat(F.lit("4"), F.substring(digits, 1, 14))
    doubled = F.aggregate(F.sequence(F.lit(1), F.lit(15)), F.lit(0), lambda total, k: total + F.when(k % 2 == 1, F.floor(F.substring(body, k, F.lit(1)).cast("int") * 2 / 10).cast("int") + F.substring(body, k, F.lit(1)).cast("int") * 2 % 10).otherwise(F.substring(body, k, F.lit(1)).cast("int")))
    out = (
        F.when(role == "email", F.concat(F.lit("user"), F.substring(code, 1, 12), F.lit("@example.org")))
        .when(role == "secret", F.substring(F.concat(code, code), F.lit(1), F.length(identity)))
        .when(role == "ip", F.concat_ws(".", F.lit("10"), *((number(1 + 6 * k, 254) + 1).cast("string") for k in range(3))))
        .when(role == "card", F.concat(body, ((10 - doubled % 10) % 10).cast("string")))
        .when(role == "ipv6", F.concat_ws(":", F.lit("fd00"), *(F.substring(code, 1 + 4 * k, 4) for k in range(7))))
        .when(role == "access-key", F.concat(F.substring(identity, 1, 4), F.upper(F.substring(code, 1, 16))))
        .when(role == "social", F.concat(F.lit("9"), F.substring(digits, 1, 8)))  # no such number is issued
        .when(role == "account", F.substring(digits, F.lit(1), F.length(identity)))
        .when(role == "phone", F.substring(F.concat(F.lit("555"), digits), F.lit(1), F.length(identity)))
    )
    for script in SYLLABLES:
        out = out.when(role == f"surname-{script}", syllables(script))
        for gender in GIVEN:
            out = out.when(role == f"given-{gender}-{script}", given(gender, script))
    return out


def distinct_replacements(identities: DataFrame, key: str) -> DataFrame:
    """``role``, ``identity`` and ``replacement``, with no replacement used twice or equal to an identity."""
    done = saved(identities.select("role", "identity").distinct().withColumn("attempt", F.lit(0)).withColumn("replacement", invented(F.col("role"), F.col("identity"), F.col("attempt"), key)))
    while True:
        first = done.groupBy("role", "replacement").agg(F.min(F.struct("attempt", "identity")).getField("identity").alias("owner"))
        real = done.select("role", F.col("identity").alias("lowered"), F.lit(True).alias("real"))
        checked = done.join(first, ["role", "replacement"]).withColumn("lowered", F.lower("replacement")).join(real, ["role", "lowered"], "left")
        again = (F.col("owner") != F.col("identity")) | F.col("real").isNotNull()
        checked = saved(checked.select("role", "identity", (F.col("attempt") + again.cast("int")).alias("attempt"), again.alias("again")))
        done = checked.withColumn("replacement", invented(F.col("role"), F.col("identity"), F.col("attempt"), key))
        if not checked.where("again").limit(1).count():
            return done.select("role", "identity", "replacement")


def in_format(value: Column, digits: Column) -> Column:
    """Put the last of ``digits`` in the places of the value's digits; a country code before them stays."""
    size = F.length(digits)
    before = lambda k: F.length(F.regexp_replace(F.substring(value, F.lit(1), k), r"\D", ""))
    total = F.length(F.regexp_replace(value, r"\D", ""))
    put = lambda letter, k: F.when(letter.rlike(r"\d") & (before(k + 1) > total - size), F.substring(digits, before(k + 1) - (total - size), F.lit(1))).otherwise(letter)
    return F.array_join(F.transform(F.split(value, ""), put), "")


def renamed(word: Column, names: Column) -> Column:
    """What a capitalised word becomes in a document with these names; null if it is none of them."""
    new = F.element_at(names, F.lower(word))
    return F.when(word == F.upper(word), F.upper(new)).otherwise(new)


def put_between(gaps: Column, values: Column) -> Column:
    return F.array_join(F.flatten(F.zip_with(gaps, values, lambda gap, value: F.array(gap, F.coalesce(value, F.lit(""))))), "")


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """One row per document: ``doc_id``, ``text`` with replacements, ``n_replaced``.

    Null texts stay null. Rows that repeat a doc_id, or have none, share their names. Other
    columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    # Written once: reading texts again costs less than searching them again.
    docs = saved(docs.withColumn("found", F.regexp_extract_all("text", F.lit(ANY), F.lit(0))))
    some = docs.where(F.size("found") > 0)
    values = saved(some.select("doc_id", F.explode(F.array_distinct("found")).alias("value")))
    kind = kind_of(F.col("value"))
    parts = values.select("value").distinct().withColumn("kind", kind).select("value", "kind", F.posexplode(parts_of(F.col("kind"), F.col("value"))).alias("place", "part")).select("value", "kind", "place", "part.*")
    known = saved(parts.join(distinct_replacements(parts, key), ["role", "identity"]))
    joined = known.groupBy("value", "kind").agg(F.array_sort(F.collect_list(F.struct("place", "replacement"))).getField("replacement").alias("new"))
    title = F.expr("substring(value, 1, length(value) - length(bare))")
    new = F.when(F.col("kind") == "name", F.concat(title, F.array_join("new", " "))).when(F.col("kind").isin("phone", "card", "social", "account"), in_format(F.col("value"), F.col("new")[0])).otherwise(F.col("new")[0])
    joined = joined.withColumn("bare", without_title(F.col("value"))).select("value", new.alias("new"))
    replaced = values.join(joined, "value").groupBy(F.col("doc_id").alias("id")).agg(F.map_from_entries(F.collect_set(F.struct("value", "new"))).alias("map"))
    words = values.join(known.where("kind = 'name'"), "value").groupBy("doc_id", "identity").agg(F.min("replacement").alias("replacement"))
    names = words.groupBy(F.col("doc_id").alias("named")).agg(F.map_from_entries(F.collect_list(F.struct("identity", "replacement"))).alias("names"))

    same = lambda column: F.col("doc_id").eqNullSafe(F.col(column))
    changed = some.join(replaced, same("id")).join(names, same("named"), "left").withColumn("gaps", F.split("text", ANY, -1))
    mentions = lambda gap: F.regexp_extract_all(gap, F.lit(CAPITALISED), F.lit(0))
    rename = lambda gap: put_between(F.split(gap, CAPITALISED, -1), F.transform(mentions(gap), lambda word: F.coalesce(renamed(word, F.col("names")), word)))
    gaps = F.when(F.col("names").isNull(), F.col("gaps")).otherwise(F.transform("gaps", rename))
    text = put_between(gaps, F.transform("found", lambda value: F.element_at("map", value)))
    again = F.when(F.col("names").isNull(), 0).otherwise(F.size(F.filter(F.flatten(F.transform("gaps", mentions)), lambda word: renamed(word, F.col("names")).isNotNull())))
    changed = changed.select("doc_id", text.alias("text"), (F.size("found") + again).alias("n_replaced"))
    return changed.unionByName(docs.where("found IS NULL OR size(found) = 0").select("doc_id", "text", F.lit(0).alias("n_replaced")))


def without_personal_data(spark: SparkSession, sf_dir: str, key: str | None = None) -> DataFrame:
    """``documents`` with personal data replaced.

    Pass a secret ``key`` to get the same replacements in every run. Without one, each run
    draws its own, so nobody can work out the originals by trying.
    """
    return replace_personal_data(read_table(spark, sf_dir, "documents"), key or secrets.token_hex(32))
