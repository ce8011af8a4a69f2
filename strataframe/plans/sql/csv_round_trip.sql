${properties}
