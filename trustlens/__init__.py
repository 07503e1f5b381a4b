"""Review reliability engine on Spark: clean product reviews and catalogue
records, build per-product rating, recency and reviewer features, flag
outliers and score how far each product's reviews can be trusted."""

from trustlens.config import DEFAULT, Settings

__all__ = ["DEFAULT", "Settings"]
