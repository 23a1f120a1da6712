"""Preparing training text: archives, quality rules, deduplication, secrets, toxicity, mixing, chats, tokens."""
