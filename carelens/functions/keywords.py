"""Keyword rule that marks a condition description as chronic."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lower-case substrings that mark a condition description as chronic.
CHRONIC_KEYWORDS = (
    "alzheimer", "asthma", "chronic", "copd", "coronary", "diabetes", "fibromyalgia", "heart failure",
    "hyperlipidemia", "hypertension", "lupus", "obesity", "osteoporosis", "prediabetes", "rheumatoid",
)

# Keywords whose first diagnosis age is profiled; each is read as a case-insensitive pattern.
ONSET_KEYWORDS = ("Diabetes", "Hypertension", "Prediabetes", "Body mass index 30+")

# Exact descriptions whose age at onset is reported.
ONSET_DESCRIPTIONS = (
    "Hypertension", "Prediabetes", "Diabetes", "Body mass index 30+ - obesity (finding)", "Hyperlipidemia",
    "Chronic sinusitis (disorder)", "Anemia (disorder)",
)


def is_chronic(description="description", keywords=CHRONIC_KEYWORDS) -> Column:
    """True when the lower-cased description contains any keyword."""
    d = F.col(description) if isinstance(description, str) else description
    pattern = "|".join(re.escape(k) for k in keywords)
    return F.lower(d).rlike(pattern)

# Conditions that primary or urgent care usually treats, in groups. An emergency
# visit whose every recorded reason falls in these groups, and that is not followed
# by an admission, is counted as avoidable. Each group lists lower-case substrings.
LOWER_ACUITY_GROUPS = (
    ("upper respiratory infection", ("sinusitis", "pharyngitis", "sore throat", "common cold", "rhinitis", "bronchitis")),
    ("ear or eye infection", ("otitis", "conjunctivitis")),
    ("urinary tract infection", ("urinary tract infection", "cystitis")),
    ("minor injury", ("sprain", "whiplash", "laceration", "contusion", "abrasion")),
    ("headache", ("migraine", "headache")),
    ("skin condition", ("dermatitis", "eczema", "acne")),
    ("back pain", ("back pain",)),
)


def lower_acuity_rank(description="description", groups=LOWER_ACUITY_GROUPS) -> Column:
    """Position (from 0) of the first group whose substring the lower-cased
    description contains; NULL when none does."""
    d = F.lower(F.col(description) if isinstance(description, str) else description)
    out = F.lit(None).cast("int")
    for rank in reversed(range(len(groups))):
        pattern = "|".join(re.escape(k) for k in groups[rank][1])
        out = F.when(d.rlike(pattern), F.lit(rank)).otherwise(out)
    return out
