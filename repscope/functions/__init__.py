"""repscope.functions"""
