-- The two-sided p-value of "t" with "df" degrees of freedom, zero below 1e-12. With
-- t = sqrt(df) * tan(angle), the tail is an integral of cos(angle)^(df - 1), taken here by the
-- tanh-sinh rule.
list_transform(
    [
        2 * exp(lgamma((df + 1) / 2) - lgamma(df / 2)) / sqrt(pi())
        * least(pi() / 2 - atan(abs(t) / sqrt(df)), 12 / sqrt(df))
        * list_sum(list_transform(range(-64, 65), lambda node:
            pi() / 80 * cosh(node / 20) / cosh(pi() / 2 * sinh(node / 20)) ^ 2
            * abs(cos(
                atan(abs(t) / sqrt(df))
                + least(pi() / 2 - atan(abs(t) / sqrt(df)), 12 / sqrt(df))
                * (1 + tanh(pi() / 2 * sinh(node / 20))) / 2
            )) ^ (df - 1)
        ))
    ],
    lambda tail: if(tail < 1e-12, 0, tail)
)[1]
