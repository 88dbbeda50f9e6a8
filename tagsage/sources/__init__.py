"""Inputs and outputs: dump lines, XML rows, the user spec, JSON cells and
snapshot folders."""
