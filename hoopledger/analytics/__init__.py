"""Player and team metrics and the reports built on them."""
