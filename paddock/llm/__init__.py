"""Preparation of text, web pages and conversations for training language models."""
