"""Tests for the training-data operators. All texts, names, credentials and chats are synthetic."""
