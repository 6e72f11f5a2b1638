"""Named jobs over a folder of sales tables, and the forecast pipelines."""
