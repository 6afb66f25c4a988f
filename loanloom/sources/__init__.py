"""Raw loan data sources: a database table, a JSON API, and file exports of either."""
