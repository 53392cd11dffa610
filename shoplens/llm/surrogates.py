"""Personal data replaced by keyed surrogates of the same type, format, script and gender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.llm.tables import documents, stored

# Signs the surrogates; whoever holds it can repeat the replacement, nobody can undo it.
DEFAULT_KEY = "shoplens"

TITLES = ("Mr", "Mrs", "Ms", "Miss", "Mx", "Dr", "Doctor", "Prof", "Professor", "Sir", "Herr", "Frau", "Monsieur", "Madame",
          "Mme", "Mlle", "Señor", "Señora", "Sr", "Sra", "Signor", "Signora", "Господин", "Госпожа")

# One word of a name; a possessive s is not part of it.
NAME_WORD = r"\p{Lu}[\p{L}\p{M}]*(?:['’][\p{L}\p{M}]{2,})*(?<=[\p{L}\p{M}]{2})"
ANY_NAME_WORD = rf"(?<![\p{{L}}\p{{M}}\p{{N}}]){NAME_WORD}"

# Names that a credential is stored under, what stands before its value, and a value that isn't just a mask.
_PASSWORD = r"(?:password|passwd|passphrase|pwd)"
_KEY = r"(?:token|secret|(?:api|access|private|secret|auth)[_ -]?key)"
_GIVEN = r"[\"']?\s{0,2}[:=]\s{0,2}"
_VALUE = r"(?=[^\s\"']*[\p{L}\p{N}])[^\s\"']{6,}"

# What each kind of entity looks like.  A name is found by its title, which also tells the gender.
PATTERNS = {
    # The short looks behind spare most places the long ones.  A key without quotes must hold a digit, as code and prose don't.
    "secret": (r"\bAKIA[0-9A-Z]{16}\b|\b(?:gh[pousr]_|sk-|xox[abprs]-|AIza)[0-9A-Za-z_-]{20,}"
               rf"|(?<=[\s\"':=])(?<=[:=]\s{{0,2}}[\"']?)(?:(?<=(?i:{_PASSWORD}){_GIVEN}[\"']?){_VALUE}"
               rf"|(?<=(?i:{_KEY}){_GIVEN}[\"']){_VALUE}|(?<=(?i:{_KEY}){_GIVEN})(?=[^\s\"'()]*\d)[^\s\"'()\[\]]{{12,}})"),
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)*\.\p{L}{2,}",
    "iban": (r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|"
             r" [A-Z0-9]{4}(?: (?=[A-Z]*\d)[A-Z0-9]{4}){1,6}(?: (?=[A-Z]*\d)[A-Z0-9]{1,3})?)(?![\p{L}\p{N}])"),
    # Social security numbers, British insurance numbers and Chinese identity numbers.
    "id": (r"(?<![\p{L}\d.-])(?:(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}|[A-CEGHJ-PR-TW-Z]{2}(?: ?\d{2}){3} ?[A-D]"
           r"|[1-9]\d{5}(?:19|20)\d{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12]\d|3[01])\d{3}[\dX])(?![\p{L}\d-])"),
    # With a country code; then American, other national ones with a leading 0 (but no dates), and Chinese mobile numbers.
    "phone": (r"\+\d{1,3}[ .-]?(?:\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}|\d(?:[ .-]?\d{2}){4})(?!\d)"
              r"|\+\d{1,3}(?: ?\(0\))?(?:[ .-]?\d{2,5}){3,5}(?!\d)"
              r"|(?<![\p{L}\d.,+-])(?:(?:1[ .-])?(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}([.-])\d{3}\1|[2-9]\d{2} [2-9]\d{2}[ -])\d{4}"
              r"|(?!\d\d[ /-]\d\d[ /-]\d{4})(?=\(?0[1-9](?:\)?[ /-]?\d){7,9}(?![ /-]?\d))\(?0\d{1,4}\)?(?:[ /-]?\d{2,8}){1,4}"
              r"|1[3-9]\d([ -]?)\d{4}\2\d{4})(?![\p{L}\d:-]|[.,]\d)"),
    "ip": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\.?\d)",
    "card": r"(?<![\d.-])\d(?:[ -]?\d){12,18}(?![\d-])",
    "ipv6": (r"(?<![\p{L}\p{N}:.])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}"
             r"|[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5}::(?:[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{1,4}){0,5})?)(?![\p{L}\p{N}:])"),
    "name": rf"(?<!\p{{L}})(?:{'|'.join(TITLES)})\.? (?:\p{{Lu}}\. ?){{0,2}}{NAME_WORD}(?:[ -](?:\p{{Lu}}\. ?)?{NAME_WORD}){{0,2}}",
}
ANY = "|".join(PATTERNS.values())

# Letters are exchanged within their row, so vowels, case and script stay.
ALPHABETS = (
    "0123456789", "aeiou", "AEIOU", "bcdfghjklmnpqrstvwxyz", "BCDFGHJKLMNPQRSTVWXYZ", "àáâãäåèéêëìíîïòóôõöùúûü",
    "ÀÁÂÃÄÅÈÉÊËÌÍÎÏÒÓÔÕÖÙÚÛÜ", "аеиоуыэюя", "АЕИОУЭЮЯ", "бвгджзклмнпрстфхцчшщ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ",
    "αβγδεζηθικλμνξοπρστυφχψω", "ΑΒΓΔΕΖΗΘΙΚΛΜΝΞΟΠΡΣΤΥΦΧΨΩ",
)

# First and last letter of other scripts' ranges; letters of these are exchanged within their range.
SCRIPT_RANGES = (
    ("Ա", "Ֆ"), ("ա", "ֆ"), ("א", "ת"), ("ا", "غ"), ("ف", "ي"), ("क", "ह"), ("ก", "ฮ"), ("ა", "ჰ"), ("ぁ", "ゖ"), ("ァ", "ヺ"),
    ("一", "龥"), ("가", "힣"), ("А", "Я"), ("а", "я"),
)

HEX = ("0123456789", "abcdef")

# After so many clashes the format of short addresses is widened.
WIDEN_AFTER = 3


def _holds_entity(text: Column) -> Column:
    """Whether a text has an entity; quick searches for a digit, an @ or a title spare most texts the full patterns."""
    hint = text.rlike(rf"[0-9@]|(?i:{_PASSWORD}|{_KEY}){_GIVEN}")
    for title in TITLES:
        hint = hint | text.contains(f"{title} ") | text.contains(f"{title}. ")
    return F.coalesce(hint & text.rlike(ANY), F.lit(False))


def _draw(seed: Column, place: Column, count: int) -> Column:
    return F.pmod(F.xxhash64(seed, place), F.lit(count)).cast("int")


def _exchanged(char: Column, seed: Column, place: Column, alphabets: tuple[str, ...]) -> Column:
    """A keyed character from the same alphabet or script; a letter of no listed script becomes a Latin one, and marks stay."""
    latin = "bcdfghjklmnpqrstvwxyz"
    chosen = F.when(char.rlike(r"\p{L}"), F.substr(F.lit(latin), _draw(seed, place, len(latin)) + 1, F.lit(1))).otherwise(char)
    for first, last in SCRIPT_RANGES:
        code = F.lpad(F.hex(_draw(seed, place, ord(last) - ord(first) + 1) + ord(first)), 4, "0")
        chosen = F.when(char.between(first, last), F.decode(F.unhex(code), "UTF-16BE")).otherwise(chosen)
    for letters in alphabets:
        chosen = F.when(F.instr(F.lit(letters), char) > 0,
                        F.substr(F.lit(letters), _draw(seed, place, len(letters)) + 1, F.lit(1))).otherwise(chosen)
    return chosen


def _letters(text: Column, seed: Column, kept: int = 0, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Exchange every character after the first ``kept``."""
    return F.concat_ws("", F.transform(F.split(text, ""), lambda c, i: F.when(i < kept, c).otherwise(
        _exchanged(c, seed, i, alphabets))))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of a card number; a valid one is a multiple of ten."""
    values = F.transform(F.reverse(F.split(digits, "")), lambda c, i: F.when(i % 2 == 0, c.cast("int")).otherwise(
        c.cast("int") * 2 - F.when(c.cast("int") > 4, 9).otherwise(0)))
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _iban_rest(iban: Column) -> Column:
    """Remainder of an account number by 97; that of a valid one is 1."""
    moved = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(4)))
    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(
        c.rlike("[0-9]"), (rest * 10 + F.ascii(c) - 48) % 97).otherwise((rest * 100 + F.ascii(c) - 55) % 97))


def _kind(mention: Column) -> Column:
    kind = F.lit(None)
    for name, pattern in reversed(PATTERNS.items()):
        kind = F.when(mention.rlike(f"^(?:{pattern})$"), F.lit(name)).otherwise(kind)
    # The words before a secret are not part of the mention.
    return F.coalesce(kind, F.lit("secret"))


def _identity(kind: Column, mention: Column) -> Column:
    """What mentions of one entity share: an address without case, the digits of a number."""
    return (F.when(kind.isin("email", "ipv6"), F.lower(mention)).when(kind == "iban", F.replace(mention, F.lit(" "), F.lit("")))
            .when(kind.isin("phone", "card"), F.regexp_replace(mention, r"\D", "")).otherwise(mention))


def _surrogate(kind: Column, identity: Column, attempt: Column, key: str) -> Column:
    seed = F.sha2(F.concat_ws("\n", F.lit(key), kind, identity, attempt.cast("string")), 256)
    wide = attempt >= WIDEN_AFTER
    extra = F.when(wide, F.concat(_draw(seed, F.lit(-1), 1000000).cast("string"), F.lit("."))).otherwise("")
    top = F.regexp_extract(identity, r"\.\p{L}+$", 0)
    email = F.concat(extra, _letters(F.regexp_replace(identity, r"\.\p{L}+$", ""), seed), top)
    octets = F.transform(F.split(identity, r"\."), lambda o, i: F.when(
        wide | (F.length(o) == 3), 100 + _draw(seed, i, 156)).when(F.length(o) == 2, 10 + _draw(seed, i, 90))
        .otherwise(1 + _draw(seed, i, 9)).cast("string"))
    card = F.concat(F.substr(_letters(identity, seed, 1), F.lit(1), F.length(identity) - 1), F.lit("0"))
    card = F.concat(F.substr(card, F.lit(1), F.length(card) - 1), F.pmod(-_luhn_sum(card), F.lit(10)).cast("string"))
    # The ending of a name often tells the gender, so its last letter stays.
    word = F.concat(identity, F.repeat(F.lower(identity), F.greatest(attempt - WIDEN_AFTER + 1, F.lit(0))))
    name = F.concat(_letters(F.substr(word, F.lit(1), F.length(word) - 1), seed), F.substr(word, F.length(word), F.lit(1)))
    account = _letters(F.substr(identity, F.lit(5)), seed)
    country = F.substr(identity, F.lit(1), F.lit(2))
    check = F.lpad((98 - _iban_rest(F.concat(country, F.lit("00"), account))).cast("string"), 2, "0")
    ipv6 = F.when(wide, F.regexp_replace(F.substr(seed, F.lit(1), F.lit(32)), "(.{4})(?!$)", "$1:")).otherwise(
        _letters(identity, seed, alphabets=HEX))
    # A secret without letters that can be exchanged is drawn from the seed in the end.
    secret = (F.when(wide, F.substr(seed, F.lit(1), F.greatest(F.length(identity), F.lit(12))))
              .when(identity.rlike("^(?:AKIA|gh._|sk-|xox|AIza)"), _letters(identity, seed, 4))
              .when(identity.rlike("^[0-9a-f]+$"), _letters(identity, seed, alphabets=HEX)).otherwise(_letters(identity, seed)))
    return (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", octets)).when(kind == "card", card)
            .when(kind == "iban", F.concat(country, check, account)).when(kind == "ipv6", ipv6)
            .when(kind == "id", _letters(identity, seed)).when(kind == "name", name).when(kind == "phone", _letters(identity, seed, 2))
            .otherwise(secret))


def _renamed(text: Column, names: Column) -> Column:
    """Exchange the words of a text that are keys of ``names``."""
    between, found = F.split(text, ANY_NAME_WORD, -1), F.regexp_extract_all(text, F.lit(ANY_NAME_WORD), F.lit(0))
    changed = F.transform(found, lambda word: F.coalesce(F.element_at(names, word), word))
    return F.concat_ws("", F.flatten(F.zip_with(between, changed, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))


def _untitled(mention: Column) -> Column:
    return F.regexp_replace(mention, r"^\p{L}+\.? ", "")


def _worded(kind: Column, mention: Column, surrogate: Column) -> Column:
    """Write a surrogate the way the mention is written, with its separators."""
    start = F.struct(F.lit("").alias("text"), F.lit(1).alias("next"))
    spaced = F.aggregate(F.split(mention, ""), start, lambda done, c: F.when(
        c.rlike(r"\d") | ((kind == "iban") & (c != " ")), F.struct(F.concat(done["text"], F.substr(surrogate, done["next"], F.lit(1))).alias("text"),
                                (done["next"] + 1).alias("next")))
        .otherwise(F.struct(F.concat(done["text"], c).alias("text"), done["next"].alias("next"))))["text"]
    return F.when(kind.isin("phone", "card", "iban"), spaced).otherwise(surrogate)


def entity_surrogates(mentions: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """The surrogate of each distinct mention, from rows (mention) or (mention, is_secret).

    A mention that stands where a credential does is one, whatever it looks like.

    Mentions of one entity share a surrogate wherever they stand.  Each word of
    a name has its own, so a surname is the same with and without a first name.  Surrogates
    that meet another entity's surrogate, or a real entity, are drawn again
    until all are distinct.  Digit runs that are no valid card number keep
    their text, as do account numbers with a wrong checksum.  Returns mention, is_secret, kind,
    surrogate and names, a map of a name's words to theirs (null for other kinds).
    """
    kind, identity = F.col("kind"), F.col("identity")
    if "is_secret" not in mentions.columns:
        mentions = mentions.withColumn("is_secret", F.lit(False))
    named = mentions.distinct().withColumn("kind", F.when(F.col("is_secret"), "secret").otherwise(_kind(F.col("mention")))).withColumn("identity", _identity(kind, F.col("mention")))
    valid = F.when(kind == "card", _luhn_sum(identity) % 10 == 0).when(kind == "iban", _iban_rest(identity) == 1).otherwise(True)
    words = F.regexp_extract_all(_untitled(F.col("mention")), F.lit(ANY_NAME_WORD), F.lit(0))
    named = named.where(valid).withColumn("identity", F.explode(F.when(kind == "name", F.array_distinct(words)).otherwise(F.array(identity))))
    named = stored(named, "mentions")
    real = named.select("kind", "identity").distinct()
    drawn = stored(real.withColumn("attempt", F.lit(0))
                   .withColumn("surrogate", _surrogate(kind, identity, F.col("attempt"), key)), "drawn")
    while True:
        first = drawn.groupBy("kind", "surrogate").agg(F.min("identity").alias("first"))
        taken = real.select("kind", F.col("identity").alias("surrogate"), F.lit(True).alias("taken"))
        checked = drawn.join(first, ["kind", "surrogate"]).join(taken, ["kind", "surrogate"], "left")
        again = (F.col("first") != identity) | F.coalesce("taken", F.lit(False))
        checked = stored(checked.select("kind", "identity", "attempt", "surrogate", again.alias("again")), "checked")
        if checked.where("again").isEmpty():
            break
        attempt = F.col("attempt") + F.col("again").cast("int")
        drawn = stored(checked.select("kind", "identity", attempt.alias("attempt"), F.when(
            F.col("again"), _surrogate(kind, identity, attempt, key)).otherwise(F.col("surrogate")).alias("surrogate")), "drawn")
    parts = (named.join(drawn, ["kind", "identity"]).groupBy("mention", "is_secret", "kind")
             .agg(F.map_from_entries(F.collect_list(F.struct("identity", "surrogate"))).alias("parts")))
    mention, names = F.col("mention"), F.when(kind == "name", F.col("parts"))
    title = F.regexp_extract(mention, r"^\p{L}+\.? ", 0)
    return parts.select("mention", "is_secret", "kind", F.when(kind == "name", F.concat(title, _renamed(_untitled(mention), names))).otherwise(
        _worded(kind, mention, F.map_values("parts")[0])).alias("surrogate"), names.alias("names"))


def with_surrogates(docs: DataFrame, key: str = DEFAULT_KEY) -> DataFrame:
    """Replace personal data and credentials in ``text`` and add n_replaced, the number of places changed.

    Finds e-mail addresses, phone numbers, IP addresses, card and account
    numbers, national ids, names after a title (and their words wherever
    else the document has them), and keys or passwords.  All other text, and documents
    without such data, stay as they are; null stays null.  Repeated rows are
    changed alike.
    """
    docs = docs.drop("n_replaced")
    text, pattern = F.col("text"), F.lit(ANY)
    row = [F.col("doc_id").alias("of_doc"), F.xxhash64("text").alias("of_text")]
    holds = _holds_entity(text)
    mentions = stored(docs.where(holds).select(*row, F.explode(F.array_distinct(F.regexp_extract_all(text, pattern, F.lit(0))))
                                               .alias("mention"), F.regexp_extract_all(text, F.lit(PATTERNS["secret"]), F.lit(0)).alias("secrets"))
                      .withColumn("is_secret", F.array_contains("secrets", F.col("mention"))).drop("secrets"), "found")
    surrogates = stored(entity_surrogates(mentions.select("mention", "is_secret"), key), "surrogates")
    changes = (mentions.distinct().join(surrogates, ["mention", "is_secret"]).groupBy("of_doc", "of_text")
               .agg(F.map_from_entries(F.collect_list(F.struct("mention", "surrogate"))).alias("changes"),
                    F.map_from_entries(F.array_distinct(F.flatten(F.collect_list(F.map_entries("names"))))).alias("names_found")))
    between, found = F.split(text, ANY, -1), F.regexp_extract_all(text, pattern, F.lit(0))
    changed = F.transform(found, lambda mention: F.coalesce(F.element_at("changes", mention), mention))
    replaced = F.concat_ws("", F.flatten(F.zip_with(between, changed, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))))
    count = F.size(F.filter(found, lambda mention: F.element_at("changes", mention).isNotNull()))
    rewritten = (docs.where(holds).join(changes, F.col("doc_id").eqNullSafe(F.col("of_doc"))
                                        & (F.xxhash64("text") == F.col("of_text")), "left")
                 .withColumn("n_replaced", F.when(F.col("changes").isNull(), 0).otherwise(count).cast("bigint"))
                 .withColumn("text", F.when(F.col("changes").isNull(), text).otherwise(replaced)))
    # Surrogates are no real names, so this finds only words that stand without their title.
    names = F.col("names_found")
    again = F.size(F.filter(F.regexp_extract_all(text, F.lit(ANY_NAME_WORD), F.lit(0)), lambda word: F.element_at(names, word).isNotNull()))
    rewritten = (rewritten.withColumn("n_replaced", F.col("n_replaced") + F.when(F.size(names) > 0, again).otherwise(0))
                 .withColumn("text", F.when(F.size(names) > 0, _renamed(text, names)).otherwise(text)))
    kept = docs.where(~holds).withColumn("n_replaced", F.lit(0).cast("bigint"))
    return kept.unionByName(rewritten.select(*kept.columns))


def surrogate_documents(spark: SparkSession, base: str) -> DataFrame:
    """All documents with personal data replaced."""
    return with_surrogates(documents(spark, base)).select("doc_id", "text", "n_replaced")
