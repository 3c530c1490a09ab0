"""Operators that turn crawled text into training data: archives, filters, duplicates, mixing."""
