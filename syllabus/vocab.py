"""Fixed word lists and default parameters of the catalogue reports."""

import datetime as _dt

# Words dropped from title word counts (common English function words).
STOPWORDS = (
    "and", "the", "of", "to", "in", "for", "with", "on",
    "by", "a", "an", "is", "at", "or", "as",
)

# Role words counted in instructor job titles.
ROLES = (
    "instructor", "engineer", "coach", "professional", "developer", "trainer",
    "teacher", "expert", "consultant", "designer", "artist", "certified",
    "entrepreneur", "founder", "architect", "author", "trader", "professor",
)

# Terms counted by the topic mention report.
MENTION_TERMS = (("python_related", "python"), ("java_related", "javascript"), ("data_related", "data"))

# Reference instant for "recent" and "stale": midnight UTC on 2024-01-01.
DEFAULT_AS_OF = _dt.datetime(2024, 1, 1, 0, 0, 0)

# Flat price per review used by the revenue estimate, in euro.
PRICE_PER_REVIEW = 50

# Year range of the instructor growth analysis.
FIRST_YEAR = 2010
LAST_YEAR = 2023

# Longest keyword the keyword table accepts.
MAX_KEYWORD_LENGTH = 50
