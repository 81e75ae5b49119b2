"""Jobs that build and maintain the Silver and Gold tables."""
