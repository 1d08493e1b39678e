"""Job posting vocabulary and tokenization of short texts.

The vocabulary only defines a token's *possible* types. :mod:`hiretrace.operators.tagging` decides
whether 'Associate' is a seniority level or a job in a given title. All patterns ignore case.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from hiretrace.functions.text import SPACE, empty_to_null

# Patterns for each seniority level and work mode. If several match, the first listed takes priority.
SENIORITY_LEVELS = {
    "principal": "principal|distinguished",
    "senior": "senior|sr|snr",
    "associate": "associate",
    "junior": "junior|jr|jnr",
    "trainee": "trainee|intern|apprentice|graduate",
}
_REMOTE = (
    "remote(?:ly)?|work(?:ing)? from home|wfh|home ?office|home[- ]based|télétravail"
)
_ON_SITE = "on[- ]?site|in[- ]office|office[- ]based|in[- ]person|vor ort"
_HYBRID_DAYS = "(?:[1-4](?:-[2-4])?|one|two|three|four) days?"
WORK_MODES = {
    # Remote or on-site work counts as hybrid if it applies to only part of the week.
    "hybrid": f"hybrid|part(?:ly|ially) (?:{_REMOTE}|{_ON_SITE})"
    f"|(?:{_REMOTE}|{_ON_SITE}) (?:up to )?{_HYBRID_DAYS} (?:a|per) week"
    f"|{_HYBRID_DAYS}(?: (?:a|per) week)? (?:{_REMOTE}|{_ON_SITE}|from home|in the office)",
    "remote": _REMOTE,
    "on-site": _ON_SITE,
}
# Every work mode match contains at least one of these substrings.
WORK_MODE_STEMS = (
    "hybrid",
    "remote",
    "home",
    "wfh",
    "travail",
    "site",
    "office",
    "person",
    " ort",
)
WORK_NOUNS = (
    "work|working|roles?|positions?|jobs?|options?|first|only|friendly|based|possible"
)

# Job title abbreviations, followed by those that only apply to the last word of a title.
ABBREVIATIONS = {
    "acct": "Account",
    "asst": "Assistant",
    "ceo": "Chief Executive Officer",
    "cfo": "Chief Financial Officer",
    "coo": "Chief Operating Officer",
    "coord": "Coordinator",
    "cto": "Chief Technology Officer",
    "dir": "Director",
    "engr": "Engineer",
    "exec": "Executive",
    "mgr": "Manager",
    "mktg": "Marketing",
    "supv": "Supervisor",
    "vp": "Vice President",
}
TRAILING_ABBREVIATIONS = {
    "acct": "Accountant",
    "admin": "Administrator",
    "dev": "Developer",
    "eng": "Engineer",
    "rep": "Representative",
    "tech": "Technician",
}

# Occupation nouns without a typical suffix, followed by a pattern for the typical suffixes.
OCCUPATIONS = (
    "aide|analyst|architect|associate|asst|barista|ceo|cfo|chef|chief|clerk|coach|coo|cook|counsel"
    "|cto|engr|executive|expert|guard|guide|hand|head|host|lead|mechanic|mgr|midwife|nanny|nurse"
    "|operative|paralegal|paramedic|pilot|rep|representative|surgeon|vet|vp"
    r"|\p{L}{2,}(?:[eo]r|erin|eur|eure|euse|trice|ist|[ae]nt(?<!ment)|ian|man|smith|kraft)"
)

# Words that identify sections of a careers site, as in 'Job alerts' and 'About us'.
SITE_PAGES = (
    "alerts?|benefits|blog|community|cookies|culture|cv|faqs?|life|log ?in|newsletter|notice"
    "|opportunities|page|perks|policy|pool|privacy|process|questions|results|resume|search|sitemap"
    "|statement|stories|terms|tips|values|about|application|back|contact|sign"
)
QUESTION_WORDS = "how|what|where|who|why"

# Generic terms and placeholders that appear in a location field instead of a place name.
GENERIC_LOCATION_WORDS = (
    "any|anywhere|area|branch|campus|flexible|global|greater|head|headquarters|home|hq|locations?"
    "|main|mentioned|metro|multiple|n|nationwide|not|offices?|other|region|several|sites?|specified"
    "|tb[acd]|unknown|various|worldwide|africa|americas?|apac|asia|emea|europe"
)

# Suffixes allowed after a place name, as in 'UK only'.
LOCATION_SUFFIXES = "area|based|metro|offices?|only|region"

# A place that follows one of these, as in 'customers in Spain', is not the job location.
NON_JOB_LOCATION_CUES = (
    "born|clients|customers|established|founded|head office|headquarter(?:ed|s)|investors|partners"
    "|sells?|sold|started|suppliers|users"
)

# Title phrases that describe the contract, the pay and the number of openings.
EMPLOYMENT_TYPES = "(?:full|part)[- ]?time|fixed[- ]term|ftc|vollzeit|teilzeit"
_AMOUNT = r"\d[\d.,]{0,11}+k?"
_CONTRACT_TERMS = (
    rf"(?:{EMPLOYMENT_TYPES}|\d\d?[- ](?:week|month|year)s?)(?: contract(?! \p{{L}}))?"
    r"|(?:maternity|paternity|parental|holiday)(?: leave)? cover"
    r"|(?:day|night|early|late|evening|weekend|1st|2nd|3rd) shifts?(?! \p{L})"
    rf"|(?:\p{{Sc}} ?{_AMOUNT}(?: ?(?:[-–]|to) ?\p{{Sc}}?{_AMOUNT})?"
    rf"|{_AMOUNT} ?(?:\p{{Sc}}|eur|gbp|usd))(?: ?(?:/ ?|per |an? )\p{{L}}{{1,5}})?"
    r"|\d\d? ?x|x ?\d\d?(?! \p{L})"
    r"|[01][.,]\d\d? ?fte|\d\d?(?:[.,-]\d\d?)? ?(?:hours|hrs|h)(?: ?/ ?| per | a )w(?:ee)?k"
)
# Title phrases that carry posting metadata or applicant eligibility.
GENDER_MARKERS = "[mfwh]/[mfw](?:/[dx])?|all genders"
_TITLE_ANNOTATIONS = (
    rf"{GENDER_MARKERS}|(?:req|ref|job id)[-:# ]{{0,3}}\p{{L}}{{0,3}}\d{{2,}}|\d{{3,}}"
    r"|posted (?:today|yesterday|\d\d?\+? \p{L}{3,6} ago)|\p{L}{4,10}-speaking|new grad"
)
# Phrases that introduce the job when the title is a full sentence.
_LEAD_IN = (
    "(?:(?:we are|we['’]re) )?(?:hiring|seeking|(?:looking|searching) for|become"
    "|(?:join|join us|join (?:our|the) team|work) as) (?:an?|our(?: next| new| first)?)"
)

_MODE = f"(?:{'|'.join(WORK_MODES.values())})(?:[- ](?:{WORK_NOUNS}))?"
_NEGATION = (
    r"no|non|not|never|neither|without|cannot|\p{L}+n['’]t|keine?|nicht|sans|pas"
)
# Matches the end of a clause prefix if the next word is still within the scope of a negation.
OPEN_NEGATION = (
    rf"(?iu)\b(?:{_NEGATION}|unable)(?: (?!(?:and|but|just|only|so)\b)\S++){{0,3}}\z"
)
_NEGATION_FILLERS = "an?|as|be|de|for|to|fully|currently|able|eligible|open|available|offer|allow|do|work"
_AVAILABILITY_WORDS = "possible|available|offered|allowed|permitted|supported|considered|an option|möglich"
_NEGATED_MODE = (
    rf"(?:{_NEGATION})(?: (?:{_NEGATION_FILLERS}|done|{_AVAILABILITY_WORDS})){{0,4}}[- ]?{_MODE}(?:(?: n?or |/){_MODE})?"
    rf"|{_MODE}(?: (?:is|are|will|ist|currently)){{0,2}}:? (?:(?:{_NEGATION})(?: be| currently)?"
    rf"(?: (?:{_AVAILABILITY_WORDS})|(?![- ]?\p{{L}}))|unavailable|impossible)"
    rf"|{_MODE} (?:(?:is|are) (?:not|never)|(?:is|are|wo|ca)n['’]t|will not|cannot)"
)

# Patterns for each token type. A token is assigned the first type it matches.
TOKEN_TYPES = {
    # Fields of work that start with a work mode or seniority keyword.
    "word": "remote (?:sensing|control|access|desktop)|home[- ]based care"
    "|hybrid (?:cloud|vehicle|app|powertrain|seed|engine)s?|senior (?:living|housing|citizens?)"
    "|junior (?:high|school)|graduate (?:school|admissions|studies)",
    "notice": rf"{_NEGATED_MODE}|{_CONTRACT_TERMS}|{_LEAD_IN}|{_TITLE_ANNOTATIONS}|urgent(?:ly)?|now hiring"
    "|immediate start|wanted|needed|featured",
    "mode": _MODE,
    # Levels that can also end a job title, and ranks outside the five seniority levels.
    "rank": "principal|associate|graduate",
    "level": "|".join(SENIORITY_LEVELS.values()),
    "lead": "lead|staff|experienced|(?:mid|entry)[- ]level",
    "grade": r"(?:level |grade |l)?(?:\d\d?|i{1,3}|iv|v)",
    # Notices and employment terms that can also start a job title.
    "badge": "new|hot",
    "term": "contract|internship|permanent|temporary|temp|freelance|seasonal|hiring|job|career",
    "cue": "(?:based |located )?(?:in|within|near|at)|greater",
    "connector": "of|and|&|or|for|to|with|on|from|de|für",
    "filler": "an?|the|this|our|your|we|us|you|is|are|all|more|now|here|view|see|read|learn|click"
    "|apply|details|jobs|careers|roles?|positions?|openings?|vacanc(?:y|ies)",
}

# Split on camel case, since text from adjacent elements may be concatenated without a space.
_CAMEL_CASE_BOUNDARY = r"(?-i:(?<=\p{Ll})(?=\p{Lu}))"
_WORD_CONTINUATION = r"[\p{L}\p{M}\p{N}]|[&'’](?=\p{L})"
_WORD = rf"(?:(?<![^ ])\.)?[\p{{L}}\p{{N}}](?:(?!{_CAMEL_CASE_BOUNDARY})(?:{_WORD_CONTINUATION}))*+[+#]*+"
_SEPARATOR_AND_WORD = rf"(?isu)\G(.*?)((?:{'|'.join(TOKEN_TYPES.values())})(?:(?!{_WORD_CONTINUATION})|{_CAMEL_CASE_BOUNDARY})|{_WORD})"


def tokenize(text: Column | str) -> Column:
    """Split text into tokens: a ``word`` or known phrase, and its preceding separator ``gap``."""
    normalized = F.regexp_replace(text, f"{SPACE}+", " ")
    pattern = F.lit(_SEPARATOR_AND_WORD)
    separators, words = (
        F.regexp_extract_all(normalized, pattern, group) for group in (1, 2)
    )
    return F.arrays_zip(separators, words).cast(
        "array<struct<gap:string, word:string>>"
    )


def detokenize(tokens: Column) -> Column:
    """Join consecutive tokens from :func:`tokenize` into text, or return null if there are none."""
    pieces = F.transform(
        tokens, lambda t, i: F.concat_ws("", F.when(i > 0, t["gap"]), t["word"])
    )
    return empty_to_null(F.concat_ws("", pieces))


def is_joining_separator(separator: Column | str) -> Column:
    """Check whether a separator keeps two words in the same segment, unlike a comma or dash."""
    return F.regexp_like(separator, F.lit(r"""^(?:[.'’"]* ?[.'’"]*|[-/_]\.?)\z"""))


def matches_whole_word(word: Column | str, pattern: str) -> Column:
    """Check whether the entire word matches the pattern, ignoring case."""
    return F.regexp_like(word, F.lit(rf"(?iu)^(?:{pattern})\z"))


def classify_token(word: Column | str) -> Column:
    """Return the first type in ``TOKEN_TYPES`` that the word matches, or null."""
    return F.coalesce(
        *(
            F.when(matches_whole_word(word, pattern), token_type)
            for token_type, pattern in TOKEN_TYPES.items()
        )
    )


def first_matching_label(
    text: Column | str, label_patterns: Mapping[str, str]
) -> Column:
    """Return the first label (e.g. of ``SENIORITY_LEVELS``) with a match in the text, or null."""
    patterns = {
        label: F.lit(rf"(?iuU)\b(?:{pattern})\b")
        for label, pattern in label_patterns.items()
    }
    return F.coalesce(
        *(F.when(F.regexp_like(text, p), label) for label, p in patterns.items())
    )


def expand_abbreviations(job_title: Column | str) -> Column:
    """Expand common job title abbreviations, leaving cases like 'Head of Tech' unchanged."""
    words = F.split(job_title, " ")

    def lookup_expansion(word: Column, abbreviations: Mapping[str, str]) -> Column:
        lookup = F.create_map(
            *(F.lit(text) for entry in abbreviations.items() for text in entry)
        )
        return F.try_element_at(lookup, F.lower(F.rtrim(word, F.lit("."))))

    def expand_word(word: Column, index: Column) -> Column:
        is_last = (index > 0) & (index == F.size(words) - 1)
        use_trailing = is_last & ~matches_whole_word(
            F.get(words, index - 1), TOKEN_TYPES["connector"]
        )
        trailing_expansion = F.when(
            use_trailing, lookup_expansion(word, TRAILING_ABBREVIATIONS)
        )
        return F.coalesce(
            trailing_expansion, lookup_expansion(word, ABBREVIATIONS), word
        )

    return F.array_join(F.transform(words, expand_word), " ")


def job_key(job_title: Column | str) -> Column:
    """Build a key ignoring case, spacing, hyphens, '&' vs 'and' and plurals; C# and C differ."""
    plural_pattern = rf"(?:^|(?<= ))({OCCUPATIONS})s\z"
    singular = F.regexp_replace(
        F.replace(F.lower(job_title), F.lit("&"), F.lit("and")), plural_pattern, "$1"
    )
    return F.regexp_replace(singular, r"[^\p{L}\p{M}\p{N}+#]+", "")


def phrase_key(name: Column | str) -> Column:
    """Build a comparison key that ignores case, spacing and punctuation."""
    normalized = F.replace(F.lower(name), F.lit("&"), F.lit("and"))
    return F.regexp_replace(normalized, r"[^\p{L}\p{M}\p{N}]+", "")
