"""Column cleansers for free-form text.

Every function here maps a string ``Column`` to a string ``Column`` built only
from Spark's built-in expressions, so it runs inside whole-stage code
generation and never leaves the JVM.  NULL input gives NULL output.

Java regular expressions differ from Python's in two ways that matter here:
``\\s`` needs the ``(?U)`` flag to cover no-break and other Unicode spaces, and
even then it leaves out U+001C..U+001F, which Python counts as white space.
``WS`` below adds them back.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it.
WS = r"[\s\x1C-\x1F]"
_U = "(?U)"

# Whole-word abbreviations expanded by normalize_text, applied in this order.
ABBREVIATIONS = [
    ("res", "residences"),
    ("apt", "apartments"),
    ("apts", "apartments"),
    ("twr", "tower"),
    ("intl", "international"),
]

# Byte values that the workbook exporter writes as _x00HH_ escapes and that
# cp1252 leaves undefined: 81, 8D, 8F, 90, 9D.
WORKBOOK_C1_ESCAPES = ["0081", "008D", "008F", "0090", "009D"]

# The 27 characters that cp1252 puts in bytes 80-9F, in byte order, paired
# with the byte they stand for.  Bytes 81, 8D, 8F, 90 and 9D are undefined.
CP1252_HIGH = [
    ("€", 0x80), ("‚", 0x82), ("ƒ", 0x83), ("„", 0x84),
    ("…", 0x85), ("†", 0x86), ("‡", 0x87), ("ˆ", 0x88),
    ("‰", 0x89), ("Š", 0x8A), ("‹", 0x8B), ("Œ", 0x8C),
    ("Ž", 0x8E), ("‘", 0x91), ("’", 0x92), ("“", 0x93),
    ("”", 0x94), ("•", 0x95), ("–", 0x96), ("—", 0x97),
    ("˜", 0x98), ("™", 0x99), ("š", 0x9A), ("›", 0x9B),
    ("œ", 0x9C), ("ž", 0x9E), ("Ÿ", 0x9F),
]

# Characters whose presence suggests Arabic UTF-8 read as cp1252.
MOJIBAKE_MARKERS = "ØÙÃÂøù"  # Ø Ù Ã Â ø ù

ARABIC = r"[\x{0600}-\x{06FF}]"

# A control code point (C0, DEL or C1) written as two hex digits.
_CTRL_HEX = "(?:[01][0-9A-Fa-f]|7[Ff]|[89][0-9A-Fa-f])"
ESCAPED_CONTROL = (
    r"(?:X00|U\+00|\\u00)" + _CTRL_HEX
    + r"|\\x" + _CTRL_HEX
    + r"|&#x0{0,2}" + _CTRL_HEX + ";"
)

# Split points before a cased letter that follows a non-cased character.
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{Lt}]"
_WORD_START = r"(?<!" + _CASED + r")(?=" + _CASED + r")"

# Separators between words, other than one single space: normalize_text makes one space of each run.
_GAPS = r" *[-_/\t-\r\xA0][-_/\t-\r\xA0 ]*|  +"
# Characters that normalize_text and the repair steps leave alone, on their own. Java
# matches a class many times faster than a search for what is outside of it.
_PLAIN = r"""^[ !"$'-*,.0-\[\]^`a-~\x{0621}-\x{064A}]+\z"""
# What else normalize_text changes beyond the case of letters: an abbreviation, a leading 'the'; and escapes.
_UNTIDY = r"(?i)\b(?:" + "|".join(short for short, _ in ABBREVIATIONS) + r")\b|^the(?: |$)|x00"
# A letter that starts a word within text free of spaces.
_INNER_START = r"([!-@\[-`{-~\x{0621}-\x{064A}])(?=[A-Za-z])"
# What no repair step changes: usual characters without the beginnings of escapes.
_SOUND = r"^[ -$&-\[\]-~\x{0621}-\x{064A}]*\z"
_ESCAPE = r"_[xX]00|X00|U\+00|&#x"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Strip leading and trailing white space of any kind."""
    return F.regexp_replace(_col(c), _U + "^" + WS + "+|" + WS + "+$", "")


def collapse_ws(c) -> Column:
    """Turn each run of white space into one space and trim."""
    return trim_ws(F.regexp_replace(_col(c), _U + WS + "+", " "))


def title_case(c) -> Column:
    """Upper-case each cased letter that follows a non-cased character.

    Letters after a cased letter are lower-cased; digits, punctuation and
    uncased scripts are left alone, so ``o'neil 5th`` becomes ``O'Neil 5Th``.
    Spark's ``initcap`` splits on spaces only, hence the explicit split.
    """
    pieces = F.split(F.lower(_col(c)), _WORD_START, -1)
    return F.array_join(
        F.transform(pieces, lambda p: F.concat(F.upper(F.substring(p, 1, 1)), F.substring(p, 2, 1 << 30))),
        "",
    )


def expand_abbreviations(c) -> Column:
    """Lower-case, expand the fixed abbreviations and drop one leading 'the'.

    A dot after an abbreviation is consumed only when a word character
    follows it (``res.`` gives ``residences.``, ``res.y`` gives ``residencesy``),
    which is what ``\\bword\\.?\\b`` does.
    """
    out = F.lower(_col(c))
    for short, full in ABBREVIATIONS:
        out = F.regexp_replace(out, _U + r"\b" + short + r"\.?\b", full)
    return F.regexp_replace(out, _U + "^the" + WS + "+", "")


def normalize_text(c) -> Column:
    """Normalise category text: separators, '&', abbreviations, spacing, title case.

    Empty results become NULL.
    """
    out = trim_ws(F.col(c).cast("string") if isinstance(c, str) else c.cast("string"))
    out = F.regexp_replace(out, "[-_/]+", " ")
    out = F.regexp_replace(out, "&", " and ")
    out = F.regexp_replace(out, _U + WS + "+", " ")
    out = expand_abbreviations(out)
    out = title_case(collapse_ws(out))
    return F.nullif(out, F.lit(""))


def single_spaced(c) -> Column:
    """Words with one space between them in place of other separators and an 'and' for '&', as normalize_text has them."""
    return F.trim(F.regexp_replace(F.replace(_col(c), F.lit("&"), F.lit(" and ")), _GAPS, " "))


def tidy_text(c) -> Column:
    """The full cleanser's result for ``single_spaced`` text that needs new case at most; NULL for all other text."""
    # initcap starts words at spaces only, so a marked space stands before other starts meanwhile.
    marked = F.regexp_replace(_col(c), _INNER_START, "$1\x01 ")
    return F.when(_col(c).rlike(_PLAIN) & ~_col(c).rlike(_UNTIDY), F.replace(F.initcap(marked), F.lit("\x01 "), F.lit("")))


def maybe_damaged(c) -> Column:
    """False for text that every repair step leaves as it is, apart from spaces that normalize_text collapses too."""
    return ~_col(c).rlike(_SOUND) | _col(c).rlike(_ESCAPE)


def strip_escaped_controls(c) -> Column:
    """Remove textual spellings of control characters.

    Handles ``XHHHH``, ``U+HHHH``, ``\\uHHHH``, ``\\xHH`` and ``&#xHH;`` (two to
    four hex digits) when the code point is 00-1F or 7F-9F.  Prefixes are
    case-sensitive, hex digits are not.
    """
    return F.regexp_replace(_col(c), ESCAPED_CONTROL, "")


def decode_percent(c) -> Column:
    """Percent-decode text, keeping the result only when it holds Arabic.

    ``+`` and malformed escapes are left as they are, and the decoded bytes
    must be valid UTF-8; otherwise the value is returned unchanged.
    """
    s = _col(c)
    guarded = F.regexp_replace(F.regexp_replace(s, r"\+", "%2B"), "%(?![0-9A-Fa-f]{2})", "%25")
    decoded = F.try_url_decode(guarded)
    # URL decoding substitutes U+FFFD for bytes that are not UTF-8; a valid
    # decode has exactly as many U+FFFD as the input spelled out or held.
    fffd_in = F.size(F.split(s, "�", -1)) - 1 + F.size(F.split(s, "(?i)%EF%BF%BD", -1)) - 1
    fffd_out = F.size(F.split(decoded, "�", -1)) - 1
    ok = decoded.isNotNull() & decoded.rlike(ARABIC) & (fffd_in == fffd_out)
    return F.when(s.rlike("%[0-9A-Fa-f]{2}") & ok, decoded).otherwise(s)


def repair_mojibake(c) -> Column:
    """Recover Arabic text whose UTF-8 bytes were read as cp1252.

    The text is mapped back to its cp1252 bytes (raw U+0080-009F count as the
    byte of the same value, characters without a byte are dropped), bytes
    F8/F9 are patched to D8/D9 and the pair D9 9A to D9 8A, then the bytes are
    decoded as UTF-8: strictly first, else with replacement characters.  The
    result is kept only when it contains Arabic, so Latin mojibake such as
    ``CafÃ©`` is never changed.
    """
    s = _col(c)
    src = "".join(ch for ch, _ in CP1252_HIGH)
    dst = "".join(chr(b) for _, b in CP1252_HIGH)
    latin = F.translate(s, src, dst)
    latin = F.regexp_replace(latin, r"[^\x00-\xFF]", "")
    latin = F.translate(latin, "øù", "ØÙ")
    latin = F.regexp_replace(latin, r"Ù\x9A", "Ù\u008a")
    raw = F.encode(latin, "ISO-8859-1").cast("string")
    strict = F.try_validate_utf8(raw)
    lenient = F.make_valid_utf8(raw)
    fixed = (
        F.when(strict.isNotNull() & strict.rlike(ARABIC), strict)
        .when(lenient.rlike(ARABIC), lenient)
        .otherwise(s)
    )
    return F.when(s.rlike("[" + MOJIBAKE_MARKERS + "]"), fixed).otherwise(s)


def strip_controls(c) -> Column:
    """Delete control characters and U+FFFD, then collapse white space.

    A tab is deleted rather than turned into a space; the result may be ''.
    """
    return collapse_ws(F.regexp_replace(_col(c), "[\\p{Cc}�]", ""))


def repair_text(c) -> Column:
    """Escaped controls, percent-encoded Arabic, mojibake, then control characters."""
    return strip_controls(repair_mojibake(decode_percent(strip_escaped_controls(_col(c)))))


def unescape_workbook(c) -> Column:
    """Undo spreadsheet export damage before repair.

    ``_x0081_`` style escapes of the five bytes cp1252 leaves undefined become
    those characters, so mojibake repair can use them; every other ``_x00HH_``
    control escape, tabs, line breaks, U+001C-001F and U+0085 become a space.
    """
    out = _col(c)
    for hexcode in WORKBOOK_C1_ESCAPES:
        out = F.regexp_replace(out, "(?i)_x" + hexcode + "_", chr(int(hexcode, 16)))
    return F.regexp_replace(out, "_x00(?:[0189][0-9A-Fa-f]|7[Ff])_|[\\t-\\r\\x1C-\\x1F\\x85]", " ")


def clean_text(c) -> Column:
    """The full text cleanser used on landing text columns."""
    return normalize_text(repair_text(unescape_workbook(_col(c))))
