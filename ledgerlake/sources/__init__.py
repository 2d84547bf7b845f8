"""Readers and feed jobs that turn raw sheet rows into typed bronze tables."""
