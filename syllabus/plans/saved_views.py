"""The saved analyses, each defined once as Spark SQL.

A catalog view is stored as SQL text, so that it outlasts the session and is
worked out anew whenever it is read. The same text also runs over DataFrames, for
reports that build on one of these analyses.

Each title is searched for every keyword of a short list. A title can only contain a
keyword whose first three characters (or all, if it is shorter) occur in the title. With a
long list titles are joined to keywords on these, which stays an equi-join whatever the
length of the list. A saved view gives the same rows either way: publish it again once a
short list has become long.
"""

from pyspark.sql import DataFrame, SparkSession

from ..functions.dates import stale_cutoff_date
from ..operators.keywords import keyword_count_within
from ..sources.catalog import qualified
from ..vocab import FIRST_YEAR, LAST_YEAR

UPDATED = "updated in the last 2 years"
NOT_UPDATED = "not updated in the last 2 years"

#: Up to this many keywords are a short list.
SHORT_LIST = 1000

# Only text with more bytes than characters can hold a letter that needs translating.
_TITLES = """
WITH titles AS (
    SELECT *, lower(CASE WHEN octet_length(courses_title) = char_length(courses_title) THEN courses_title
        ELSE translate(courses_title, 'İΣ', 'iσ') END) AS title FROM {courses} WHERE courses_title IS NOT NULL
), wanted AS (
    SELECT keyword, lower(translate(keyword, 'İΣ', 'iσ')) AS term FROM {keywords}
)"""

_MATCHES_OF_SHORT_LIST = _TITLES + """, matches AS (
    SELECT /*+ BROADCAST(wanted) */ titles.*, keyword FROM titles JOIN wanted ON contains(title, term)
)"""

_MATCHES = _TITLES + """, pieces AS (
    SELECT *, explode(array_distinct(flatten(transform(sequence(0, 3), size ->
        transform(sequence(1, greatest(length(title) - size + 1, 1)), place -> substring(title, place, size)))))) AS piece
    FROM titles
), matches AS (
    SELECT pieces.*, keyword FROM pieces JOIN wanted ON piece = substring(term, 1, 3) AND contains(title, term)
)"""

_ENGAGEMENT = "CASE WHEN num_reviews = 0 THEN 0D ELSE try_divide(CAST(num_reviews AS DOUBLE), duration_hours) END"

VIEWS = {
    "popular_keywords": _MATCHES + """
SELECT year(created_date) AS year, keyword, count(*) AS course_count
FROM matches GROUP BY year(created_date), keyword ORDER BY year DESC NULLS FIRST""",
    "keyword_exploration": _MATCHES + """
SELECT keyword, sum(num_reviews) AS total_reviews, avg(rating) AS average_rating, avg(duration_hours) AS average_duration
FROM matches WHERE duration_hours IS NOT NULL GROUP BY keyword""",
    "engagement_score": f"""
SELECT courses_title, rating, full_name, num_reviews, duration_hours, {_ENGAGEMENT} AS course_engagement
FROM {{courses}} JOIN {{instructors}} ON instructors_id = instructor_id
WHERE num_reviews > (SELECT avg(num_reviews) FROM {{courses}})
  AND duration_hours > (SELECT avg(duration_hours) FROM {{courses}})
ORDER BY course_engagement DESC NULLS FIRST""",
    "update_history": f"""
SELECT full_name, courses_title, rating, num_reviews, duration_hours, {_ENGAGEMENT} AS course_engagement,
    CASE WHEN last_update_date < to_date({{stale_before}}) THEN '{NOT_UPDATED}' ELSE '{UPDATED}' END AS update_status
FROM {{courses}} JOIN {{instructors}} ON instructors_id = instructor_id WHERE duration_hours IS NOT NULL""",
    # The frame holds the year before only, so a gap year gives no growth.
    "instructor_growth": f"""
WITH yearly AS (
    SELECT instructors_id, year(created_date) AS year, count(*) AS made FROM {{courses}}
    WHERE year(created_date) BETWEEN {FIRST_YEAR} AND {LAST_YEAR} GROUP BY instructors_id, year(created_date)
), compared AS (
    SELECT *, max(made) OVER (PARTITION BY instructors_id ORDER BY year RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS made_before
    FROM yearly
)
SELECT full_name, year, (made - made_before) / made_before * 100 AS growth_rate
FROM compared JOIN {{instructors}} ON instructors_id = instructor_id
WHERE (made - made_before) / made_before * 100 > 50 ORDER BY growth_rate DESC""",
}


def _text(name: str, keywords: DataFrame | None) -> str:
    """The SQL of an analysis, with the way of matching that suits the number of keywords."""
    if _MATCHES in VIEWS[name] and keyword_count_within(keywords, SHORT_LIST):
        return VIEWS[name].replace(_MATCHES, _MATCHES_OF_SHORT_LIST)
    return VIEWS[name]


def analysis(name: str, as_of=None, days: int = 720, **tables: DataFrame) -> DataFrame:
    """The analysis ``name`` over DataFrames ``courses`` and ``instructors`` or ``keywords``."""
    return tables["courses"].sparkSession.sql(_text(name, tables.get("keywords")), stale_before=stale_cutoff_date(as_of, days).isoformat(), **tables)


def save_view(spark: SparkSession, name: str, database: str) -> DataFrame:
    """Create or replace the catalog view ``name`` over the clean tables of ``database``, and read it."""
    tables = {table: qualified(database, table) for table in ("courses", "instructors", "keywords")}
    keywords = spark.table(tables["keywords"]) if "{keywords}" in VIEWS[name] else None
    text = _text(name, keywords).format(stale_before=f"'{stale_cutoff_date().isoformat()}'", **tables)
    spark.sql(f"CREATE OR REPLACE VIEW {qualified(database, name)} AS {text}")
    return spark.table(qualified(database, name))
