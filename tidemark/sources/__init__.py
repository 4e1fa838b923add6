"""Readers and writers for every layer of the lake: bronze files, the silver
price table and the keyed gold tables."""
