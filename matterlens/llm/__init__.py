"""Operators for preparing language-model training data: search, tokenising, web archives, chats, filters, mixing."""
