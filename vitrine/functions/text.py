"""Text cleansing expressions: trimming, accent folding, label humanizing and city correction.

Each function takes the SQL text of an input expression and returns SQL text
built from native functions (translate, replace, regexp_replace, a literal map
lookup), so a whole table's cleansing becomes one projection that stays in
whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.sql import in_list, lit

# Lower-case accented letters and the plain letter each folds to, position by position.
ACCENTED = "áàâãäåéèêëíìîïóòôõöúùûüçñ"
UNACCENTED = "aaaaaaeeeeiiiiooooouuuucn"

# City values that name no city (states, a district, an e-mail, a number, placeholders); all become 'unknown'.
JUNK_CITIES = (
    "bahia", "minas gerais", "santa catarina", "parana", "centro", "unknown",
    "vendas@creditparts.com.br", "04482255", "* cidade",
)

# Suffix rules that restore an apostrophe, in the order they are tried:
# (endings that trigger the rule, [(text to replace, replacement), ...]).
APOSTROPHE_SUFFIX_RULES = (
    ((" d oeste", " doeste"), ((" d oeste", " d'oeste"), (" doeste", " d'oeste"))),
    ((" do oeste",), ((" do oeste", " d'oeste"),)),
    ((" d agua", " dagua"), ((" d agua", " d'agua"), (" dagua", " d'agua"))),
)

# Known misspellings and abbreviations with the city each stands for, in the order they are tried.
CITY_ALIASES = (
    (("bh",), "belo horizonte"),
    (("rj",), "rio de janeiro"),
    (("sp", "sp / sp", "sao paluo", "sao pauo", "sao paulop", "sao paulo - sp", "sao paulo / sao paulo",
      "sao paulo sp", "são paulo", "saopaulo"), "sao paulo"),
    (("ao bernardo do campo", "sao bernardo do capo", "sbc", "sbc/sp"), "sao bernardo do campo"),
    (("ribeirao preto / sao paulo", "ribeirao pretp", "riberao preto", "robeirao preto"), "ribeirao preto"),
    (("rio de janeiro / rio de janeiro", "rio de janeiro \\rio de janeiro", "angra dos reis rj"), "rio de janeiro"),
    (("auriflama/sp",), "auriflama"),
    (("barbacena/ minas gerais",), "barbacena"),
    (("brasilia df",), "brasilia"),
    (("carapicuiba / sao paulo",), "carapicuiba"),
    (("cariacica / es",), "cariacica"),
    (("lages - sc",), "lages"),
    (("maua/sao paulo",), "maua"),
    (("mogi das cruzes / sp", "mogidascruzes"), "mogi das cruzes"),
    (("pinhais/pr",), "pinhais"),
    (("santo andre/sao paulo",), "santo andre"),
    (("sao sebastiao da grama/sp",), "sao sebastiao da grama"),
    (("belo horizont",), "belo horizonte"),
    (("cascavael",), "cascavel"),
    (("floranopolis",), "florianopolis"),
    (("mogi das cruses",), "mogi das cruzes"),
    (("portoferreira",), "porto ferreira"),
    (("tabao da serra",), "taboao da serra"),
    (("s jose do rio preto", "sao jose do rio pret"), "sao jose do rio preto"),
    (("sando andre",), "santo andre"),
    (("sao jose dos pinhas",), "sao jose dos pinhais"),
    (("arraial d'ajuda (porto seguro)",), "arraial d'ajuda"),
    (("andira-pr",), "andira"),
    (("juzeiro do norte",), "juazeiro do norte"),
    (("paincandu",), "paicandu"),
    (("sao miguel d'oeste",), "sao miguel do oeste"),
    (("santa barbara d oeste", "santa barbara d´oeste"), "santa barbara d'oeste"),
    (("maceiao",), "maceio"),
    (("linharesl",), "linhares"),
    (("embuguacu",), "embu guacu"),
    (("vila bela da santssima trindade",), "vila bela da santissima trindade"),
    (("bacaxa (saquarema)   distrito",), "bacaxa"),
    (("praia grande (fundao)   distrito",), "praia grande"),
    (("vitorinos   alto rio doce",), "vitorinos"),
)

# Ordered literal repairs for geolocation city text: (find, replace with).
GEO_CITY_REPAIRS = (("-", " "), ("...", ""), ("´", ""), ("%26apos%3b", "'"), ("³", "o"), ("£", ""))


def _alias_map_sql() -> str:
    pairs, seen = [], set()
    for aliases, city in CITY_ALIASES:
        for alias in aliases:
            if alias not in seen:  # the first rule naming an alias wins
                seen.add(alias)
                pairs += [lit(alias), lit(city)]
    return "map(" + ", ".join(pairs) + ")"


def fold_accents(x: str) -> str:
    """Replace lower-case accented letters by their plain letter; other characters stay."""
    return f"translate({x}, {lit(ACCENTED)}, {lit(UNACCENTED)})"


def strip_line_breaks(x: str) -> str:
    """Delete CR and LF anywhere in the value."""
    return f"translate({x}, {lit(chr(13) + chr(10))}, '')"


def humanize_label(x: str) -> str:
    """Underscores become spaces, then surrounding spaces are removed; NULL stays NULL."""
    return f"trim(translate({x}, '_', ' '))"


def collapse_spaces(x: str) -> str:
    """Trim, then squeeze runs of spaces into one. Tabs and NULL are unchanged."""
    return f"regexp_replace(trim({x}), ' {{2,}}', ' ')"


def repair_geo_text(x: str) -> str:
    """Apply the ordered literal repairs used on geolocation city text."""
    for find, repl in GEO_CITY_REPAIRS:
        x = f"replace({x}, {lit(find)}, {lit(repl)})"
    return x


def correct_city(x: str) -> str:
    """Ordered city correction rules; the first match wins and the result is not re-corrected.

    NULL stays NULL; junk values become 'unknown'; apostrophe suffix rules
    replace every occurrence of their patterns; exact aliases map to their
    city; anything else has its spaces collapsed. ``x`` should be a column
    reference, as it is repeated in the rule tests.
    """
    parts = [f"CASE WHEN {x} IS NULL THEN NULL", f"WHEN {x} IN {in_list(JUNK_CITIES)} THEN 'unknown'"]
    for endings, replacements in APOSTROPHE_SUFFIX_RULES:
        cond = " OR ".join(f"endswith({x}, {lit(e)})" for e in endings)
        fixed = x
        for find, repl in replacements:
            fixed = f"replace({fixed}, {lit(find)}, {lit(repl)})"
        parts.append(f"WHEN {cond} THEN {fixed}")
    parts.append(f"ELSE coalesce(element_at({_alias_map_sql()}, {x}), {collapse_spaces(x)}) END")
    return " ".join(parts)


def normalize_city(x: str) -> str:
    """Lower-case, trim, fold accents, delete CR/LF and trim again (customer and seller cities)."""
    return f"trim({strip_line_breaks(fold_accents(f'trim(lower({x}))'))})"


def normalize_geo_city(x: str) -> str:
    """Lower-case and trim, literal repairs, accent folding (geolocation cities)."""
    return fold_accents(repair_geo_text(f"trim(lower({x}))"))


def canonical_city_sql(x: str) -> str:
    """Normalized and corrected customer or seller city."""
    return correct_city(normalize_city(x))


def canonical_city(c: Column | str) -> Column:
    """Column form of the customer and seller city cleansing."""
    name = c if isinstance(c, str) else None
    if name is None:
        raise TypeError("canonical_city takes a column name")
    return F.expr(canonical_city_sql(f"`{name}`"))


def _duck_lit(value: str) -> str:
    """A DuckDB string literal: quotes doubled, backslashes kept as they are."""
    return "'" + value.replace("'", "''") + "'"


def duck_normalized_city(x: str) -> str:
    """DuckDB text of the customer and seller city normalization."""
    return (f"trim(translate(translate(trim(lower({x})), {_duck_lit(ACCENTED)}, {_duck_lit(UNACCENTED)}), "
            "chr(13) || chr(10), ''))")


def duck_city_sql(x: str = "n") -> str:
    """DuckDB text of the city correction rules applied to the normalized city ``x``."""
    parts = [f"CASE WHEN {x} IS NULL THEN NULL",
             "WHEN " + x + " IN (" + ", ".join(_duck_lit(j) for j in JUNK_CITIES) + ") THEN 'unknown'"]
    for endings, replacements in APOSTROPHE_SUFFIX_RULES:
        cond = " OR ".join(f"suffix({x}, {_duck_lit(e)})" for e in endings)
        fixed = x
        for find, repl in replacements:
            fixed = f"replace({fixed}, {_duck_lit(find)}, {_duck_lit(repl)})"
        parts.append(f"WHEN {cond} THEN {fixed}")
    for aliases, city in CITY_ALIASES:
        parts.append("WHEN " + x + " IN (" + ", ".join(_duck_lit(a) for a in aliases) + f") THEN {_duck_lit(city)}")
    parts.append(f"ELSE regexp_replace(trim({x}), ' {{2,}}', ' ', 'g') END")
    return " ".join(parts)
