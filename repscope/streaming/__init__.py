"""repscope.streaming"""
