"""Operators that turn raw documents, pages and chats into language-model training data."""
