"""Operators that turn raw text, pages, URLs and chat logs into language-model training data."""
