"""petalcast: Spark jobs that relate daily flower-auction prices to weather and school events.

The package turns raw API responses (auction JSON pages, weather JSON pages, school-calendar
XML pages) into landed tables, keeps daily graduation counts and an event list up to date through
repeatable merges, and builds the daily marts that dashboards read.  Every job is a DataFrame
plan; Python runs on executors only for Unicode normalisation.
"""

__version__ = "0.1.0"
