"""Personal data replaced by surrogates of the same type, with DataFrame operations only.

Detected entities are e-mail addresses, phone numbers, payment card numbers, social security
numbers, IPv4 addresses, secrets such as access tokens, and names that follow a title. Each gets a
surrogate made from a secret key: digits stay digits and letters stay letters of the same case,
separators keep their place, a name keeps its title and gets names of the same gender and script.

Surrogates belong to what a mention refers to, not to its spelling, so references survive within and between
texts. A phone or card number counts by its digits, a mail address without regard to capitals, and a person
by given name and surname: "Mrs. Ada Byron" and "Mrs. Byron's" get the same new surname. Each mention
keeps its own format. Different entities have different surrogates: those that clash with each other
or with an entity of the corpus are drawn again until none does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martwright.llm.batches import keep

EMAIL, IP_ADDRESS, CARD, PHONE = "email", "ip_address", "card", "phone"
IDENTITY, SECRET, NAME = "identity_number", "secret", "name"

# Titles by gender, and names to choose from by script and gender.
TITLES = {
    "male": ("Mr", "Herr", "Monsieur", "Señor", "Господин"),
    "female": ("Mrs", "Ms", "Miss", "Frau", "Madame", "Señora", "Госпожа"),
}
NAMES = {
    ("latin", "male"): (
        *("Adam", "Anton", "Bruno", "Carl", "Daniel", "David", "Erik", "Felix", "Hugo", "Ivan", "Jonas", "Julian"),
        *("Leo", "Lucas", "Marco", "Martin", "Nils", "Oscar", "Pablo", "Paul", "Robert", "Samuel", "Simon", "Victor"),
    ),
    ("latin", "female"): (
        *("Alice", "Anna", "Bianca", "Clara", "Diana", "Elena", "Emma", "Eva", "Greta", "Hanna", "Ida", "Irene"),
        *("Julia", "Laura", "Lena", "Lucia", "Marta", "Mia", "Nina", "Nora", "Olivia", "Paula", "Sofia", "Vera"),
    ),
    ("cyrillic", "male"): ("Антон", "Борис", "Виктор", "Егор", "Иван", "Кирилл", "Максим", "Олег", "Павел", "Роман"),
    ("cyrillic", "female"): ("Алина", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Марина", "Нина", "Ольга", "Софья"),
}
# Surnames are put together from these.
SYLLABLES = {
    "latin": ("bar", "cor", "dan", "fel", "gar", "hol", "kin", "lor", "mar", "nor", "pel", "ros", "san", "tor", "vel", "win"),
    "cyrillic": ("бар", "вел", "гор", "дан", "зор", "кор", "лан", "мар", "нов", "пол", "рос", "сав", "тар", "фед", "хол", "чер"),
}

_TITLE = "(?:" + "|".join(TITLES["male"] + TITLES["female"]) + r")\.?"
_CALLS = "(?:[Cc]all|[Tt]el|[Tt]elephone|[Pp]hone|[Ff]ax|[Cc]ell|[Mm]obile|[Dd]ial|[Nn]umber|[Tt]elefon|[Tt]él|[Tt]eléfono)"
# Card numbers have 16 digits, or another length behind the first digits of the brands that use it.
_CARDS = (
    r"\d{4}(?:[ -]?\d{4}){3}",
    r"3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    r"3[0689]\d\d[ -]?\d{6}[ -]?\d{4}",
    r"4\d{12}",
    r"6\d{3}(?:[ -]?\d{4}){3}[ -]?\d{1,3}",
)
_PHONES = (
    # International numbers in any grouping; those of North America have ten digits after the 1.
    r"\+1(?:[ .()/-]{0,2}\d){10}",
    r"\+\d(?:[ .()/-]{0,2}\d){7,14}",
    # The last group has four digits, as groups of three are how other large numbers are written.
    r"(?:1[ .-]?)?(?:\(\d{2,4}\)[ .-]?|\d{2,4}[ .-])\d{3,4}[ .-]\d{4}",
    # With few separators, only digits that a number can have there. A point could be a decimal one.
    r"(?:1[ -]?)?(?:\([2-9]\d\d\)[ -]?|[2-9]\d\d[ -])[2-9]\d\d[ -]?\d{4}",
    r"(?:1[ -]?)?[2-9]\d\d[ -]?[2-9]\d\d[ -]\d{4}",
    # Ten digits in a row are a phone number where the text says so.
    r"(?=\d{10})(?<=" + _CALLS + r"\W{1,3})1?[2-9]\d\d[2-9]\d{6}",
    r"0[1-9](?<between>[ .-]?)\d\d(?:\k<between>\d\d){3}",
    r"0\d{2,4}[ /-]\d{6,8}",
)
# Each pattern starts only where a run of its own signs starts, so long runs are read once.
PATTERNS = {
    EMAIL: r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    IP_ADDRESS: r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)",
    CARD: r"(?<![\w.+-])(?=\d)(?:" + "|".join(_CARDS) + r")(?!\w)",
    PHONE: r"(?<![\w.+-])(?=[\d+(])(?:" + "|".join(_PHONES) + r")(?!\w)",
    # Names in programs are words joined by underscores, so a secret is without them.
    SECRET: r"(?<![A-Za-z0-9])(?=[A-Za-z]*+\d)(?=\d*+[A-Za-z])[A-Za-z0-9]{20,}+(?!\w)",
    IDENTITY: r"(?<![\w.+-])\d{3}-\d{2}-\d{4}(?!\w)",
    NAME: r"(?<![\p{L}\p{M}])" + _TITLE + r" \p{Lu}[\p{L}\p{M}'-]++(?: \p{Lu}[\p{L}\p{M}'-]++)?",
}
ANY = "|".join(PATTERNS.values())
# What precedes a phone number proper: a country code, also where no separator follows it, or the 0 or 1 that
# is dialled before numbers of other areas.
COUNTRY_CODE = r"\+(?:\d{1,3}(?=\D)|[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
DIALLED_FIRST = r"^(?:" + COUNTRY_CODE + r"(?: ?\(0\))?|1(?=(?:\D*\d){10}$)|\(?0)"
# Parts of a name get surrogates of their own; given names are told apart by gender.
SURNAME, GENDERS = "surname", ("male", "female")
_POSSESSIVE = "'s$"


def _drawn(seed: Column, place: Column | int, below: int) -> Column:
    """A number under ``below`` from two hexadecimal digits of ``seed``."""
    at = F.pmod(F.lit(place) if isinstance(place, int) else place, F.lit(128)) * 2 + 1
    return F.conv(F.substring(seed, at, F.lit(2)), 16, 10).cast("int") % below


def _scrambled(value: Column, seed: Column) -> Column:
    """``value`` with every ASCII digit and letter drawn anew, within its own kind."""

    def sign(old: Column, i: Column) -> Column:
        # Letters that are hexadecimal digits stay so.
        kinds = ((r"^[0-9]$", 48, 10), (r"^[a-f]$", 97, 6), (r"^[A-F]$", 65, 6))
        kinds += ((r"^[a-z]$", 97, 26), (r"^[A-Z]$", 65, 26))
        result = F
        for kind, first, size in kinds:
            result = result.when(old.rlike(kind), F.char(_drawn(seed, i, size) + first))
        return result.otherwise(old)

    return F.array_join(F.transform(F.split(value, ""), sign), "")


def _pick(options: tuple[str, ...], seed: Column, place: Column | int) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), _drawn(seed, place, len(options)) + 1)


def _parts(value: Column, kind: Column) -> Column:
    """What a mention refers to: (kind, form) for each part that gets a surrogate, in its normal form."""
    number = F.when(kind == PHONE, F.regexp_replace(value, DIALLED_FIRST, "")).otherwise(value)
    form = (
        F.when(kind == EMAIL, F.lower(value))
        .when(kind.isin(PHONE, CARD, IDENTITY), F.regexp_replace(number, r"\D", ""))
        .otherwise(value)
    )
    words = F.split(F.regexp_replace(value, _POSSESSIVE, ""), " ")
    female = F.regexp_replace(F.get(words, F.lit(0)), r"\.$", "").isin(*TITLES["female"])
    part = lambda kind, form: F.struct(kind.alias("kind"), form.alias("form"))
    surname = part(F.lit(SURNAME), F.lower(F.element_at(words, -1)))
    given = part(F.when(female, "female").otherwise("male"), F.lower(F.get(words, F.lit(1))))
    return (
        F.when((kind == NAME) & (F.size(words) > 2), F.array(surname, given))
        .when(kind == NAME, F.array(surname))
        .otherwise(F.array(part(kind, form)))
    )


def _in_format(value: Column, kind: Column, made: Column) -> Column:
    """The surrogates ``made`` for the parts of a mention, written the way the mention is."""
    first = F.get(made, F.lit(0))
    before = F.when(kind == PHONE, F.regexp_extract(value, DIALLED_FIRST, 0)).otherwise("")
    between = F.split(value.substr(F.length(before) + 1, F.length(value)), "[0-9]", -1)
    digits = F.transform(between, lambda text, i: F.concat(text, F.substring(first, i + 1, F.lit(1))))
    surname = F.when(value.rlike(r" \p{Lu}{2,}(?:'s)?$"), F.upper(first)).otherwise(F.initcap(first))
    named = F.concat_ws(" ", F.substring_index(value, " ", 1), F.get(made, F.lit(1)), surname)
    return (
        F.when(kind == NAME, F.concat(named, F.regexp_extract(value, _POSSESSIVE, 0)))
        .when(kind.isin(PHONE, CARD, IDENTITY), F.concat(before, F.array_join(digits, "")))
        .when((kind == EMAIL) & (value == F.upper(value)), F.upper(first))
        .otherwise(first)
    )


def _new_name(form: Column, kind: Column, seed: Column, attempt: Column) -> Column:
    """A surname in lower case, or a given name of the same gender, in the script of ``form``."""

    def name(script: str) -> Column:
        # Every new attempt adds a syllable or a name, so there are always some left.
        syllables = F.transform(F.sequence(F.lit(3), attempt + 5), lambda i: _pick(SYLLABLES[script], seed, i))
        given = {
            g: F.array_join(F.transform(F.sequence(F.lit(1), attempt + 1), lambda i: _pick(NAMES[script, g], seed, i)), "-")
            for g in GENDERS
        }
        return F.when(kind == SURNAME, F.array_join(syllables, "")).when(kind == "female", given["female"]).otherwise(given["male"])

    return F.when(form.rlike(r"\p{IsCyrillic}"), name("cyrillic")).otherwise(name("latin"))


def _seed(value: Column, kind: Column, attempt: Column, key: str) -> Column:
    """256 hexadecimal digits that only the holder of the key can work out."""
    return F.concat(
        *(F.sha2(F.concat_ws("\0", F.lit(key), kind, value, attempt, F.lit(i)), 256) for i in range(4))
    )


def _surrogate(form: Column, kind: Column, attempt: Column, seed: Column) -> Column:
    # Addresses and domains are ones that no network uses: 240.0.0.0/4 and names under example.*
    address = F.concat_ws(".", _drawn(seed, 0, 15) + 240, *(_drawn(seed, i, 256) for i in (1, 2, 3)))
    ending = F.substring_index(form, ".", -1)
    mail = F.concat(
        _scrambled(F.substring_index(form, "@", 1), seed),
        F.lit("@"),
        *(_pick(SYLLABLES["latin"], seed, i) for i in (125, 126, 127)),
        F.lit(".example."),
        F.when(ending.isin("com", "net", "org"), ending).otherwise("com"),
    )
    # The exchange 555 has no real lines. Later attempts leave it, as it holds only so many numbers.
    phone = _scrambled(form, seed)
    unused = (attempt < 3) & (F.length(form) == 10)
    phone = F.when(unused, F.regexp_replace(phone, r"\d{3}(?=\d{4}$)", "555")).otherwise(phone)
    return (
        F.when(kind == EMAIL, mail)
        .when(kind == IP_ADDRESS, address)
        .when(kind == PHONE, phone)
        .when(kind.isin(SURNAME, *GENDERS), _new_name(form, kind, seed, attempt))
        .otherwise(_scrambled(form, seed))
    )


def _draw(table: DataFrame, key: str) -> DataFrame:
    """``table`` (form, kind, attempt) with the surrogate of each form at that attempt."""
    form, kind, attempt = (F.col(c) for c in ("form", "kind", "attempt"))
    seeded = table.select(form, kind, attempt, _seed(form, kind, attempt, key).alias("seed"))
    return seeded.select(form, kind, attempt, _surrogate(form, kind, attempt, F.col("seed")).alias("surrogate"))


def _kind(value: Column) -> Column:
    result = F
    for kind, pattern in PATTERNS.items():
        result = result.when(value.rlike(f"^(?:{pattern})$"), F.lit(kind))
    return result.otherwise(SECRET)


def _distinct_surrogates(forms: DataFrame, key: str) -> DataFrame:
    """(form, kind, surrogate) for distinct (form, kind); no two share a surrogate."""
    current = keep(_draw(forms.withColumn("attempt", F.lit(0)), key), "surrogates")
    # Given names alone point to nobody, so those of the corpus may be used again.
    real = forms.where(~F.col("kind").isin(*GENDERS)).select(F.col("form").alias("surrogate")).distinct()
    while True:
        # Of those that drew the same, the first keeps it; nobody keeps another one's real value.
        own = F.struct("form", "kind")
        first = current.groupBy("surrogate").agg(F.min(own).alias("keeps"))
        judged = (
            current.join(first, "surrogate")
            .join(real.withColumn("taken", F.lit(True)), "surrogate", "left")
            .withColumn("again", F.col("taken").isNotNull() | (own != F.col("keeps")))
        )
        if judged.where("again").isEmpty():
            return current.drop("attempt")
        attempt = (F.col("attempt") + F.col("again").cast("int")).alias("attempt")
        current = keep(_draw(judged.select("form", "kind", attempt), key), "surrogates")


def surrogates(entities: DataFrame, key: str) -> DataFrame:
    """(value, surrogate) for the distinct values of ``entities``.

    Values that refer to the same entity get the same surrogate, each in its own format; others differ.
    """
    values = entities.distinct().withColumn("kind", _kind(F.col("value")))
    parts = keep(
        values.select("value", F.col("kind").alias("type"), F.posexplode(_parts(F.col("value"), F.col("kind"))).alias("place", "part"))
        .select("value", "type", "place", "part.*"),
        "entities",
    )
    made = _distinct_surrogates(parts.select("form", "kind").distinct(), key)
    return (
        parts.join(made, ["form", "kind"])
        .groupBy("value", "type")
        .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("made"))
        .select("value", _in_format(F.col("value"), F.col("type"), F.col("made.surrogate")).alias("surrogate"))
    )


def replace_personal_data(documents: DataFrame, key: str, column: str = "text") -> DataFrame:
    """``documents`` with every detected entity of a text column replaced, and n_entities.

    All rows stay; texts without entities, null ones included, are untouched. ``key`` decides the surrogates and
    must stay secret, as they could otherwise be traced back by trying values.
    """
    own = [c for c in documents.columns if c != "n_entities"]
    found = documents.select(*own, F.regexp_extract_all(F.col(column), F.lit(ANY), F.lit(0)).alias("_found"))
    some = F.coalesce(F.size("_found"), F.lit(0)) > 0
    untouched = found.where(~some).select(*own, F.lit(0).alias("n_entities"))
    # The row number holds for the stored rows only, so they are stored before it is used.
    affected = keep(found.where(some).withColumn("_row", F.monotonically_increasing_id()), "personal_data")
    mentions = affected.select("_row", F.posexplode("_found").alias("place", "value"))
    table = surrogates(mentions.select("value"), key)
    replacements = (
        mentions.join(table, "value")
        .groupBy("_row")
        .agg(F.sort_array(F.collect_list(F.struct("place", "surrogate"))).alias("_new"))
    )
    # The text between the entities alternates with their surrogates.
    between = F.split(F.col(column), ANY, -1)
    joined = F.array_join(
        F.transform(between, lambda part, i: F.concat(part, F.coalesce(F.get("_new.surrogate", i), F.lit("")))), ""
    )
    replaced = affected.join(replacements, "_row").select(
        *(joined.alias(c) if c == column else F.col(c) for c in own), F.size("_found").alias("n_entities")
    )
    return untouched.unionByName(replaced)
