"""repscope.operators"""
