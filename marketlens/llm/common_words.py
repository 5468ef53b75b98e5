"""Words that people put into passwords, then those of technical prose, most common first."""

COMMON_WORDS = """
password admin welcome letmein qwerty monkey dragon master login football baseball sunshine princess shadow superman
michael jennifer jordan hunter killer summer winter spring autumn secret test guest user root default changeme example
sample dummy placeholder your insert value string none null true false token key api access house love angel computer
internet server database manager system hello world money freedom whatever with this that from file should will when
only which type used have object class return name list data function values under same more case using check first
like error method other must into distributed module code given number does also here ignore than then need call there
because each empty result either some work copy import where raise input before after returns self types names index
make without information argument single different path tests instance specific order doesn output objects instead
they optional line time tuple specified pandas array github passed these defined called both support required would
version except python just arguments functions dtype licenses always sure returned exception bool since strings float
them methods already issues license dict current match integer whether format size multiple last pass attribute valid
length column level copyright been bytes based text create avoid following numpy expected want such source between
otherwise cannot additional found present start original files possible implementation even writing raised noqa being
provided back parameter cases contains over invalid uses available columns still language read sequence part right
could point change works most through details containing supported message created their dictionary zero above needed
obtain handle errors about second mode keyword raises behavior element issue block ensure reference software below
while what calls elements characters directly special attributes classes means base standard fail directory missing
allow equal another param once left results applicable added encoding memory generated keys variable func character
permissions else field contain style state process implied model parameters might during warning args include express
compliance correct compatibility limitations convert options testing scalar lines item write next removed agreed
regarding within buffer arrays governing calling setting those ownership range least contributor were equivalent attr
long versionadded agreements table local corresponding context boolean subclass shape existing until actually allowed
done running full converted remove package fields cache well find keep fails binary many itself mapping explicitly
common deprecated currently never option tuples numbers including ndarray form matches datetime times items extra
internal necessary defaults instances ignored override skip exists matching take header correctly unique note
representation cast custom needs dtypes position byte callable useful exist negative parent named inside expression
simple actual large inputs operation integers takes every axis against nested interface assignment cover underlying
versions later prefix variables checks loop numeric kwargs lists node open real protocol exceptions changed library
unless entry rather indices rows offset place group pragma info filename count constructor series complex conversion
fixed passing allows extension something operations requires handling pygments less frame relative stored checking
cause thread space parse nothing metadata written automatically target closed environment gets maximum returning
iterator content generate main around build comparison reserved replace close exactly side very sets global future
command apply specify parsing resulting anything modules normal assert flag docs changes provide again label logic
location regular built iterable included unicode paths namespace sort precision previous stream small know date
appropriate reading makes supports width compatible subclasses multi trailing comment documentation team various
double pattern random applied control known longer syntax safe encoded require considered implemented representing
limit usage compare whose enough similar entries property explicit update mask provides points doctest three define
schema creating sorted wrong related mixed initial treated made operator print break request better handled pyspark
contents failed alias parsed connection rights look assume bugs though spark slice preserve stop lambda lower examples
child properly event store references shouldn performance give whitespace seconds whole appear much complete determine
body show view along modify generator warnings installed leading final stack configuration behaviour really platform
handler search implement arbitrary shared includes parser display adding labels nodes depending users ones mean effect
split messages caller algorithm filter bound according ints probably condition particular meth difference able gives
replaced floats produce section compute pyarrow positive positional socket possibly signature happen absolute enabled
starting builtin pairs expect happens short definition wrap properties headers duplicate associated step separate
minimum decimal union basic keywords script hash down collection constant wrapper pair color failure verify wrapped
parts load scalars represents overflow prevent things outside exact timeout imported larger attempt kind recent config
accept terms total generic entire structure pytest starts checked specifying timezone docstring having exit yield
descriptor save taken across response newline window help creates floating blocks fill unit infer supplied validation
modified accepted cached iteration public tree greater everything incompatible ordered repr backwards literal bits
sequences regex validate spaces levels freq general requested execution crash flags inner tested indexing comments
rules dimension temporary round reset versionchanged immediately decorator words mypy bounds handles backward address
requests pull represent beginning addition query formatted good implementations release trying doing indicating
runtime operators graph perform loaded codes unknown simply plain rest best indicates hypothesis usually formatting
expressions callback preserved distribution consistent private spec dataframe append together statement separator
features typing fully strict fast accepts core thing problem followed remaining interpreter escape faster platforms
depends category trigger reason select categories packages desired digits aliases pickle engine casting struct smaller
registered going previously forward construct groups identical directories making likely cpython processing
dimensional updated working contained report word hold axes listed occurs force subset encodings threads runs client
matrix send fall aren therefore description high assigned higher resolution inference wait creation host disabled
timestamp char converting constants disable certain unchanged clear determined internally copies occur identifier
batch traceback outputs inferred project categorical didn interval ordering separated follows external others
dimensions dataset session quoted document computed proper json specifies overridden copied adds fallback exclude
functionality console executed enable padding lookup consider timedelta selected raising legacy compiler imports
specification weight record push models port sent subject helper indexes application formats indicate zeros product
link represented systems skipped several repeated drop offsets manually move semantics selection feature signal
ensures normalized intended guaranteed further delete compiled ends assumed broken weights meaning equality leave
program suite detect extract free chunk native relevant wise causes twice year share stable catch setup outer scheme
follow continue looks tokens mark auto terminal aware title children deleted stdout printed partial period settings
fine important scope debug individual frequency counts implicit cycle produced status dates domain reduce recursive
thus reverse vector initialized applies reads regression params optimization slow static tags lexer register
extensions suffix compared treat duplicates tensor hook branch component readable unsigned defines collections
deprecation third sign contiguous performed rank conditions speed boundary implements ascii windows little inplace
described math annotations chunks holds sizes encode locale neither earlier appended dependent typically signed come
member active generally resolve naive records derived events produces replacement omitted sorting past alternative
resource comparing maps interpreted optionally rule comparisons direct stderr notice filled track become join received
seems refer purposes problems kept combination abstract extended compat changing older broadcast invoked install
decode requirement incorrect subprocess normally garbage linear saved comma turn looking care serialized combinations
however recursion started amount calculate components account positions upper machine dicts edge filesystem patterns
purpose goes embedded strategy coerce misc potentially plus unused days suitable easy blank overrides device switch
collected proxy disk appears wrapping annotation getting mapped keeps chars sense arithmetic construction opened
silently partition warn decoded loading deal fixture globals regardless constructed major expects origin pool dropped
nullable successfully importing failing matched processed connect compression seen inherited sometimes matter aligned
overwrite affect breaks quotes optimized processes height groupby recursively frames inserted merge zone execute maybe
scale storage members background month expensive escaped generation moved anyway marker depend taking assumes prior
reported assign inspect container identity post limited stuff evaluated printing inherit decoding power transform
arrow reached alive newlines strip half term quote separately builtins upon descriptors respectively debugging writes
nearest reader clean requirements indexer wiki becomes hashable truncated early square wheel comes hard recommended
indexed cleanup depth summary literals marked pretty passes smallest restore task increasing unexpected cross
dependency closing chain shutdown fact factory calculated calculation tools visible converts buffers enum formatter
implementing logging action rely distinct align responsible normalize undefined minimal lock overlap places accessed
locations definitions alignment reasons executable registry statistics ignoring away resources async computing
convenience locals handlers chosen resolved lengths pickling throw evaluate seed propagate blob configured generates
often shown queue coding letter threading writer applying epoch pydantic tries caused shows finally dynamic vary
average latest layout structured subsequent digit pointer decorated coverage mechanism largest division priority init
efficient infinite dependencies page variant dictionaries generating reuse colors evaluation displayed unsupported
corresponds indent avoids hence excluded encountered begin statements numerical pylint ways building contributors
middle themselves variance backed repeat preferred identifiers ambiguous yields export rounding filters collect
precedence commands units highlight independent typed choose providing importlib failures serialization ascending
shapes segfault copying four trace magic combined alpha unittest site insensitive receive shell builds deep email
filling immutable pipe initialization iterate inline addresses ever blocking satisfy succeed necessarily guarantee
verbose corner partitions masked ufunc widget finished allowing indentation pure factor defining easier computation
constraints sparse capture mozilla cols network almost guess slicing behave updates slices presence strictly quite
tell whenever detected especially highest merged template differences compile timestamps streaming duplicated slightly
lowercase significant policy attrs supposed plugin filenames symbolic differ completely latter attempts replaces
prompt recognized retain sending approach lazy operand occurrence among reversed training supporting consistency forms
connections boundaries logical storing opening permission caching consecutive inverse classmethod stdlib caught
parsers virtual hack lost dataclass periods libraries kernel symbol refers introduced designed preserves loader steps
reduction initialize waiting mock assertion attention occurred giving specifier mismatch unlike backend overlapping
overload pyright stdin archive meant equals hostname threshold backslash choice specifically styles coordinates worker
remote head terminated thrown replacing wraps patch shift obtained meta incorrectly vectors leak onnx destination
circular successful potential please ranges assuming consumed states detail consume accessing datetimes torch emit
triggered documented tables hand draw differently font hooks compressed operate links overhead behaves family respect
dynamically sentinel mostly tasks combine ready invoke eval grouping sensitive trip lead keeping expand finite
inclusive monotonic bottom bias interactive cell tempfile extracted removing adjust encoder partially grouped scripts
nans render subtype ufuncs emitted choices allocated sources placed newly limits direction flattened truncate stripped
segment usual scipy roundtrip continuation modes suppress figure streams ending duration parallel unnecessary
metaclass excluding success void dispatch candidate eventually executing colon concrete languages human decoder
qualified wasn intermediate span distributions workaround implicitly frozen image parquet aggregate casts correspond
transformed hidden safely remain maintain endian generators callbacks transition cost pickled cleared initializer
elsewhere serialize reshape cursor completion referenced prints codec authentication reasonable localhost pending
accuracy exponent structures channel improve matplotlib writable predicate wide fewer microseconds separators nice
stores sanity located completed overriding parametrized descending aggregation broadcasting unsafe bare minor escapes
determines experimental area holding weird routines controls utility center quantile integral multiplication delay
binding enforced ndarrays asyncio markers whereas says approximate expanded hour diff lowest interpolation relies
validated breaking canonical finish ignores triggers beyond onto notation think deviation probability fraction
transpose validator rename week charset releases loops released milliseconds extend infinity affected singleton bins
onnxruntime remains front algorithms conversions haven scaling notes retrieve reports driver ndim installation race
routine docstrings views documents symbols coefficient describing shallow imaginary cells redirect nulls untyped
tolerance tensors hide spam ctypes sockets discard tabs held samples cycles explanation fold interesting layer bind
proto dataclasses deterministic flexible degrees dateutil pathlib filtering effective convention white delimiter
pseudo identify sized fetch exported bases progress conflict intersection provider leaves upcast cython readline
modification await terminate consists entirely hashes mutate auth metrics kwarg packaging portion prefixes reporting
attempting indented prevents temporarily coroutine mutable hasn integration practice reduced filtered falls plugins
constructing astype fresh originally removes expr detection namedtuple moving soon although causing elif median
insertion drawn skipna highlighting succeeds alone unpack lineno seem signals usable retrieved beta near increase
caches instantiated meaningful combining conditional loss normalization detailed idea alternate closest remainder
implies tzinfo minutes indicated pick unset distinguish blue converter performs batches quantized theme rtype hint
symlink slash retry reach intervals exclusive redundant appending buffered payload slot coerced compliant enables
indicator turns transformation symmetric swap cancelled quantization strategies brackets shorter vars destroyed triple
throws flush turned splitting counter retained fragment uppercase observed decreasing booleans years buffering illegal
impossible discarded anymore rounded signatures acceptable decide constraint coercion exec rich flat mainly transport
effects certificate edges declared stops incomplete differs easily instantiation guide clock wrappers underscore
letters occurrences expressed proxies setuptools observations validators gzip prefer someone connected bytearray
mappings showing anchor forces skipping weakref attached counting careful iterators schemes segments selector manual
exposed discussion sides hints logger chunked iterables towards dump super tried submit captured modifying basis
helpers declaration kinds estimate appropriately applications printable omit annotated issuecomment prediction dense
coefficients grid nanoseconds numba renderable symlinks black operating pointing likes hours wants blocked finding
plot mutated timezones gencodec automatic tool leaving packed minute solution stopped commit correlation helps nonzero
iterating multiprocessing configure stats subclassing flow leads pipeline rolling perhaps home invocation username
evaluates covers service accessible interpret covered belongs assignments convenient preserving alter moment divide
lose ensuring extras editor percent linked complicated populate phase datatype markup screen locally partitioning
protobuf concat polynomial multipart itemsize interchange overwritten introspection optimize yielding multiline
inserting collector fractional slower fits formed shall sends protected selecting renamed nesting simpler sampling
instantiate servers exhausted expose computes prefixed framework verification converters dots bold subgraph setitem
history pathname minus codecs worth parentheses dealing weak effectively distribute concatenation inherits horizontal
chained representable folding profile dist performing fusion lexers security temp jump distance unspecified dotted
legal decimals newer compares attach attempted delta propagated simplify answer reject tracebacks accurate specifiers
developers google datasets squared matrices singular dropna forced strides dont party describe entered trivial
bytecode representations seek analysis enforce saving frequencies disallowed splits timer functools unix tricky
managed observation transposed iterations shrink specialized weekday accessor primitive knows defer isinstance rate
determining machinery situation programming green sufficient allocation doctests vertical affects unlikely weighted
calculations indexers ddof distutils updating padded deleting concatenated calculating drive continuous cleaned
reflect joined submodule reused selects folder huge percentile zipfile staticmethod namespaces directive somewhat
runner dialog threaded nanosecond counted leap risk tail tells exits cancel protocols scan measure okay stay
decorators shortcut exercise fake button partitioned quickly rendered concurrent constructors unpickling controlled
quoting inconsistent satisfied clause author marks actions variants cert mouse executor dropping predictions
initializers respective searching skips calendar preceding reliable region delimited parents sections uniform valued
grammar floor internals border callables tracking populated finds directives conflicts datetimelike leaks fork glob
latin pieces ordinal piece specifications anywhere advanced recognize naming sharing transfer complexity worked
serializer hierarchical governed parses reindex resolver highlighted supertype cumulative startup guard issued
hexadecimal exceed fitting lets strong producing expansion subtraction repeatedly invariant live granted callers ahead
requiring urllib registration substring people scaled couldn signs natural limitation bools rejected drops midnight
capturing chance primary getitem download macro schemas plotting wheels masks closes relatively trick conform
containers digest involved bunch allocate asynchronous particularly came physical abort repository effort ratio
expanding memoryview gone rare exited overflows recorded operands stage reductions shrinking responses ourselves
adjacent defs hang technically plan elementwise formatters diagonal iloc menu searched prepend compress unpacked
similarly resolving errno sync hierarchy dead adapted microsecond course timeouts concatenate malformed adjusted
rewrite spaced powers acts initially optimizer constructs engines interrupted essentially sleep scheduled friendly
drawing coordinate mismatched transformations stacked xref mtime interfaces lookups queries looked rendering
backslashes existent identifying zones repeats unary multiply falling writeable getattr possibility quick functional
candidates trimmed identified atomic bindings underscores closure checkers bucket restored convertible recommend opset
promotion multidimensional stat mess unpacking unavailable readonly recurse norm bogus happened const magnitude belong
opposed frozenset superclass score modulo afterwards slots increment sorts randomly receives lazily linux builder
receiving zoneinfo vectorized approximately histogram assigning pypi fused mutation htest describes disables clients
instruction declarations despite exceeds peps opposite bracket wish suppressed unbound consisting inheritance typical
mimic submodules design utilities discrete quantize frac commas prog matters finder merging fancy behind soft sliced
teardown fitted urls footer ffill thousands manner disallow cookie mutating translate wouldn accepting posix yielded
treatment population compound roots products consumes obvious deadlock flatten classification upstream conf
serializable retries dims animal nano redirected suffixes uncompressed specially bitwise unconditionally helpful
assumption reconstruct situations evaluating endianness surrogate roughly swapped consist restriction unbounded
accordingly guarantees precise abcd logged discovered handshake refs treats instantiating facing braces vals fastpath
confusing supply interaction opcode hashing undocumented primarily contexts fairly universal subtract puts translated
mixin prepare learn encodes wrote ability degree comparable reflected collecting validating spacing ellipsis
optimizations mapper fillna crashes labeled divisor equiv pypa stride ticket archives listing architecture
intentionally mail delimiters punctuation quantiles squares prepended involving spurious folded workers scenario
widths apache respected independently transformers casted refcount preference invoking tracing improved slashes
somewhere reproduce tokenizer eggs truncation heuristic cookies existence covariance manage multiplied restrictions
measured verifies unhashable chunksize unwrap expecting cond unions downstream stateful fixtures comprehension pytz
equation bfill unequal smoke iterated former maintained composite feed commonly compilation ordinary deferred
endpoints simulate approximation arbitrarily thought timing truncating pickles klass conventions simplest unrelated
compact bother duck inspired presented transforms tied coming appearance consumer projects correctness checkpoint
kernels equivalence editable registering late zlib quiet globally unmodified varies lack environments edit strftime
forever machines indirectly endif wildcard idempotent shifted safety dest instructions couple verified modifications
resets barrier java leaf profiling considering displays trim understand cats optimal light spans keepdims enumerate
listlike defaulting development browser debugger angle exiting renaming exposes hosts standalone finalizer wanted
hereby permitted incoming subclassed reduces ties squeeze ideal play nonexistent promote cluster recreate conjunction
modern certificates bytestring interpretation redirects outcome circle cased proc fault aggregations individually
multiindex accidentally templates httplib importable delegate unable localized pages finalization spawn installing
bounded efficiently solve wall equally ranks achieve absent whitespaces conflicting theory increases asked strange
stackoverflow monotonically completes parenthesis referred exponential verifying downloaded chaining eager shuffle
circuit fixing unordered foobar scales reindexing downcast foreground deliberately concepts rebuild sequential owner
mentioned extending pack altered efficiency begins advance domains conn persistent deletion browse reload unreachable
simplified catalog intercept checker wake developer picklable rightmost predicates confirm projection relying reorder
categoricals flaky providers polynomials deprecate forbidden enabling worry validity accesses longest immediate stub
basically relationship opcodes locks stripping locked preceded analyze extends loads adapter executes simultaneously
dedicated stacklevel triggering overall joining divmod connecting semi bypass turtle endpoint derivative backport
serializing roll identically iter transforming discovery upgrade midx clip usecols timedeltas masking robust wire
tracked assertions draws parametrization resize clone lots triples glibc shorthand satisfies regexp managers programs
atexit goal accumulate declare enter established replacements formula evenly solely quotient processor distinction
proceed escaping heap summed mutually undo waits generics sampled configurations idle decision correspondence grouper
solved coroutines italic parametrize tkinter prompts five opens trees encrypted disabling fastest modifier idlelib
exceeded targets reliably propagation removal substitute displaying logs mixing listening dialect nonlocal exports
extracting customize closer ugly heads regexes buggy performant resetting business terminates modifies vice versa
pairwise kill interpreters datatypes dataframes metric summation cancellation room fetched truth tabular timeseries
forcing scenarios intp margin uint conftest transitions bigger protect hits months keyed management suggested sane
enclosing purely localize excel commented person multiples estimated predicted inexact deepcopy octal boxes annotate
tagged forwarded catching sees excludes lang resolves forget moves homogeneous logically cartesian destroy branches
ideally unbiased quarter varying jira subplots surrogates consumers propagates coercing shifting reso bootstrap
straight introduce minimize emulate fileobj succeeded nature official echo patched assumptions fractions life emits
reaches walk sensible greedy principle clears separating inheriting invokes maxsize inserts benefit discover
irrelevant backing overloaded prepared factors leftmost transaction country demand definitely percentage apple click
complain simplicity widgets favor plots needing impact listener choosing treating falcon justify analogous macros
unquoted tzdata numexpr regrtest appends subdirectories sysconfig quit venv hopefully orders entity complement cyclic
difficult blow lies uniformly desc cleaning avoided gracefully noise dash rounds baseline trusted fashion ended
transformer dunder namedtuples defaultdict util unnamed latency broadcasted picked estimator epsilon orient byteorder
bird lexicographically rtol dark secondary stays subroutine subtypes sessions great lacks operates addr surrounding
reachable fixes collisions daylight translation pipes poll narrow carry stacking accumulated central density sigma
infinities miss remember customized everywhere libc titles initializing oriented termination curly dual somehow shares
gateway setter inferring tick membership achieved latex dimensionality backends classname questions criteria dirty
cuda uninitialized pointers netloc redirection integrations roundoff futures extraction marking saves fname installs
said outfile intent transparent meet searches additions acquire scanning denominator midpoint percentiles derive
respects overwriting extremely owns consuming consumption overloads subinterpreters happy argparse anyone question
symmetry rarely worse launch structs pivot aggregating corrupt clipboard alphanumeric residuals pyproject microsoft
logits psutil restricted fsspec rcond argsort filesystems unfortunately decodes stopping mistake coded flushed lemburg
aliased fullname linecache bail manipulation spelling identifies unnecessarily carefully patching encounter wider
explain portions replay enums authors classic coerces frequently linearly paragraph deeply subnormal rejects
invalidate registers recently confused freed alert overwrites elapsed secure substrings clearly confusion invocations
catches losslessly verbosity merges triangle toplevel unlimited interrupt restart companion existed encryption shim
pinned executors concatenating decomposition thresholds uniques rabbit holes lion parrot nrows resultant atol prod
activation licensed fragments exporting brace warns bundle searchsorted mergesort visibility dups informative silence
breakpoint popped differing octet entering channels rewind uuid terminating finalizers incremental enclosed wins
heading sheet descriptions numbered interpolated occurring surprising explained substitution checksum apart obtaining
shortest concept gmail literally embedding unregister millisecond flavor obsolete externally daemon indeed unhandled
surrounded maintains stray versus highly medium blah vertically communication denote frequent dirs avoiding virtualenv
scoped underline stages reducing notebook statistic joins putting consistently infers bars factorization cumsum
interpolate isna clearing nogil codepoint ttype caption pycon ansi discriminator ravel recarray defect nopython
pyshell subdirectory syscall shutil dangling pointed conforms finalized modifiers tokenize lifetime ambiguity merely
natively delayed pushed outermost ticks scanned seealso topics texts casing satisfying nonnegative touch backtracking
abbreviation examine micro quadratic unpickle primitives mirror duplication notified certs trust visit semaphore
finishes integrate insensitively getter reasonably referencing claim positives aggregated hardware yellow indirect
expired problematic jobs xdist deserialized residual binds online nanos relation credentials gradient requesting isin
backfill resampling reshaped reordered agree django consolidated peak packing happening indicators preprocessor interp
flip destructor duckdb buildbots isolated speedup browsers popular mmap devices unaffected decides endings portable
interfere diagnostic managing oldest hardcoded traditional audio detects mimics face opener lone subtracting worst
gaps lookahead believe numerator sentence prime dividing serves fatal fills involve scopes lambdas collapse exposing
thereof databases resume anonymous gamma trouble fourth refactoring innermost unusual alphabet shebang configurable
focus recording whichever interact parity parameterized divided faulthandler perf inject absence spearman interest
ipython tutorial skew colormap subarray historical producer reprs segfaults invert autosummary toctree xfail perky
opaque basename compressor friends compiling repetitions understood filepath seekable weakrefs divisible hyphen jumps
advantage sock memo heavily restores subtle rewriting funcs specs descendant apparently estimates hyphens underflow
unaligned star classmethods timed unambiguous inspection locate yourself similarity sufficiently promoted
abbreviations lives unified traced animation hasattr restoring pickleable costly rewritten injected proposed collects
explode evolving persist validates cores reflection impl utils offers renders activated vocabulary train demonstrating
unstack daily sdist budget deque linalg stylesheet vendored leaked propagating fastparquet multiplicity quicksort
giampaolo buildbot controlling walking strips querying shot locales subscript darwin interested imply translates
refactor circumstances blanks eliminate recover flexibility curve serve reproducible badly silent numerically
scientific additionally quantity tracks introduces supplying retains gathered expires manages honored augmented hiding
thanks highlights legend variety suites argv collision learning completions injection bigint paper pruned traversal
activate persistence sink buckets doubles pearson statistical quality squeezed abcde skiprows boxed stick mocked stale
discouraged answers emitting shrinks graphs preparation useless resized capable phrase shut longdouble coef nodeid
upcasting groupers curses iterates snapshot substitutions referring basics manipulate deletes conservative zeroes
desirable normalizing tracker permit throughout colons considers possibilities critical seeking nicer preventing
octets predefined lexical wildcards adjustment equivalents scores proportional allowable extreme inverted maintaining
substituted conforming nonempty mandatory overview uniqueness bitmap normalizes obviously denotes profiler wild
schedule savings patches pprint behaviors repetition plane images canvas ctype decided repeating grained notify
probabilities thinks unescaped scatter freqs paste lama mammal dogs loses resample solver peer pypy unclear lowercased
straightforward sourcecode atom syntactic entities mocks asarray arraylike suppose queried gain funcname abbreviated
weeks handy slowest captures dirname summarized ipaddress presentation subsequently contextmanager stand book wink
accessors modulename variations zipimport fnmatch estimation ought semicolon opts intact losing rotated incremented
untrusted junk grab traverse establish recognised traversing varargs extracts involves setattr counterpart revision
misrepresented pixels geometry demo busy tiny serial prune killed datagram retrieves initializes sorter decorate
commutative clustering throwing gender variation chunking mismatches ceil trained mixture hist testcase mirrors truthy
prereleases paren anchored carries fuse verbatim pruning diffusion matmul argmax contrib cmdline ruff ifdef linenos
foreign discarding defects strided overlaps weighting subtest tzaware thead shrinker waiter popup sticky inclusion
borrowed grey hashlib dedent anchors expands increased pydoc arch hope permutations unwrapped accurately uniquely
refuse modname band draft improvements maximal authorization backslashreplace truly adapt scanner enhanced spawned
doctype subsets cosine rational stricter multiplying reraise prototype decompression calculates grow bodies annoying
gotten told selectors chains refused reply syntactically guessed scheduling vendor freely deltas tbody invisible
revised reflects calibration composed inst structural entropy dashes contrast deduplication aligns identities
exponentially denoted intersect combines refresh cloud inlined unpickled plotted parallelism alternatively generalized
degradation reindexed aggfunc sheets openpyxl unicodedata price algo asserts reconstructed alongside bundled nocover
linking stuck idna frameworks singletons fonts superset nowrap flushing shaped subarrays signedinteger reshaping evil
inequality oneof encodable lexsorted myself pertaining inspected rmtree breakpoints truncates responsibility environ
poor algebra outcomes ditto terminator decoders mailbox numbering delivery marshal importer sensitivity spread
correction seeing lenient textwrap deeper capability affecting technique continues lzma mechanisms reentrant stands
arise complains metaclasses seven comprehensions reaching cipher mind ness serious acquired forked unfinished
allocations certainly deals recipes caution varname clusters goto comprehensive warm enters semantically layers
prohibited improvement eagerly pluggy configuring unstable reloaded aggregates semantic ranking species preferences
chooses eigenvalues folds approx psser reusing rectangle multirow pytorch snake dayfirst unstacked poorly mismatching
finalize prerelease tripping benchmark subgraphs repo forbid buttons orig decompress pretend terminals agent corrupted
delegation sibling exhaust perfectly conjugate diagonals swapping unstructured holidays xdeg ydeg appname emoji viewer
subinterpreter enforcement alphabetically detached issuing digests eight resort fileno detecting subscripts issubclass
owned directions clamp readers multicolumn pkgutil integrated standards plural relations smoothing bandwidth
triangular recompute procedure aspects besides ceiling closely mantissa switched greatest cheap logarithm descendants
looping inefficient freshly notable historically statically dance strptime weren untouched parens heterogeneous
successor unrecognized segmentation viewing interacting alternatives pressed fontsize horizontally qualname exitcode
umask launched lexicographic globalns covariant manifest binomial exceeding qualifier serializes scala materialize
backtick dumps accumulator nullability textual asof demonstrates discussed significantly deserialize confidence
factorial subplot predict appeared discards longtable preamble horse workbook mass minimizing predictable leaking
counters card route guides spellings codepoints broadcastable extraneous quant pixel elem cleanly meson packet tunnel
pools subparts behaved tight subok lexsort trimming heapsort argmin editing downloads instant tzawareness attachment
ylabel hover spinner renderables wakeup pathnames till bufsize encounters hitting went decompressed aliasing tabsize
thin nbytes suggest harder inspecting asynchronously uname listen precede respond violation pickler meets transient
capabilities quotechar presumably encoders interactively topic unbuffered asking practical strongly logistic perfect
measures agreement selections targeted placement rotation retrieval tarfile disclaimer took abcdef embed pops
offending exhaustive cope overflowing signify semaphores ephemeral confuse claims cloned queues tends defaulted
unintuitive insufficient keyboard turning erroneously continued clauses deduced subprocesses desktop localns narrowed
capitalized theoretical opname fromlist periodic recursing disjoint duplicating replicate paired autoattribute
declaring invariants artifacts deserialization missed decryption receiver decay flows kendall belonging sparsify
sharex huggingface allclose stability typevars embeddings einsum unneeded forwards activations capsule perl tooltip
fortran urlopen httpbin dies refuses hood accounting transmission zeroth unraisable capi itertools jitted pointwise
styler uninstall overlapped awaited restrict gave hides architectures visited attacks recreated centered flushes
tweaks knowledge indents traces collapsed ordinals east cancelling whence connects families dictates alphabetical
dispatched revert creator shadowed regenerate mocking notion grows geometric rectangular interior quartiles contract
continuations disallows superclasses introduction powerful switches mention matcher intention unsorted incrementing
nearly toward mime determination driven mimetypes sake today reordering spent contextual descriptive graphics clicking
floordiv gather zombie quotation malloc miscellaneous aims absolutely signifies expectation services bootstrapping
observability accounts profiles concern analyzed iterative precisely concurrently doubled collation typecode
dispatches deduplicate backoff policies urlparse retried suffixed kurtosis regarded boxplot role gaussian appearing
ancestors successive unmapped animals cobra positionally styled amounts denoting organized rkey cumprod asserting
sortedness rebuilding solid unparsed interleave freeze typeshed swallow infrastructure triplet adapters contact
retrieving downloading disappear deficient tolerances deliver exercises beware spline reproject reopen loaders
datetimetz factorize analogue jaraco platformdirs scrollbar pysqlite micahel delegated blocksize essential emulation
excess eliminating summarize suppressing customization clang unusable computations relied informational consequence
stronger advertising inheritable translating kqueue bump termios subdir blindly surrogateescape onwards pager monitor
sums speeds measurement stdio stamp manipulating unaltered unwanted dangerous indication rotate substantial finishing
snippet trade cheaper survive interprets frozensets accidental delivered redefined tracemalloc arrive iteratively fair
abstraction inter exceptional capacity synchronization initialised identification verb substituting deadline shutting
acquiring movement volume agnostic difflib contrary developed todo enhance negatives hanging exotic optimisation clash
rejection oparg mangled accommodate runpy pasted hole serializers peek artifact redef growth subquery cube introspect
unmatched differentiate interoperability theta unparsable regularization solves forming isnan distro meaningless
cummax xlsxwriter understanding easiest intentional yearfirst estimators isolation unreliable sits specialization bert
flipped benchmarking llama accumulation clipping rmin rmax folders allocator restrictive tokentype toml monospace
fragile hangs troubleshooting aborted feather refactored boxing gotchas inversion inaccurate sphinx valgrind descr
holiday denied checkout fuzzy localtime consolidate locator yanked watcher chrome menus viewed rationale reraised trap
unlink tmpdir compiles considerably utcoffset contribute probe offered publicity omitting epoll topmost writers
placeholders delim likelihood clocks contributions fallbacks exponents ranked demonstration offer mathematical ease
removals prepending snippets timeit executions preset leftover growing encapsulates recv dumped conceptually penalty
dealt ident unfortunate noop challenge tolist scheduler protection disks drives demonstrate alternately extent letting
intuitive albeit regions cutoff redo invalidated arising redistribute kids visual mainloop canceled poly bgcolor
pressing orientation became decompressor returncode feeding narrowing analyzing mutates mimicking heavy forking
arrives ancestor presents linker maximize health guards batching zipped prop recovery errorifexists datasource anti
asks collectors assigns configs recommendation hardcode parametric chart separates maintenance ensemble principal
namely orthogonal subcommand reality evaluator beetle hippo pser panda shield purple toprule midrule bottomrule stata
fish delegates backticks variadic squeezing repl shrunk groupings importance historic chardet multibyte versioning
musl subtree contributes pretrained unmasked exporter production tokenized solutions accelerator dispatcher guessing
pygmentize themes sugar formerly stringescape fstrings javascript ndef hostnames claimed silly declares quirk hinting
altering contextlib conditionally corruption meantime dask unobserved infs argname deallocated putmask imag
preservation weekly derivatives differentiation derivation nomask killing excinfo loggers unquote printer varint
sqlite lossy dtyped simplejson scroll icon linesep settable precedes vulnerable debugged unconditional compresslevel
forwarding prove newest mount sortable redirecting proceeds associate harmless indefinitely redefinition violated
placing distinguishes nasty memoize suffer stateless unencoded resp adhere decl plaintext nicely ratios cuts
proportion publication meanings dividend agrees unambiguously compensate diag unreadable blockwise staticmethods
parties realize finders clever exclusion died awaiting interactions permanently binascii subtracted capath ciphers
readability waste fetching waited sender authenticate heuristics earliest auxiliary materialized diffs warranty mortem
pipermail unorderable liable appreciated clicked logo approximated genexpr hacky reassign sophisticated narrower
bookkeeping seeds randomness synchronous polling indirection decremented projected ported serving reloading
checkpointed watermark coalesce compose windowing plotly submitted zstandard multiplier incur upload synchronize
sequentially batched stubs outliers ternary installations correlations impurity classifier standardized parallelized
distances conditioned resampled viper born zebra lkey tiger elephant figsize xticks hexbin broadcasts assembled biased
interning reducer holder interned usages tripped musllinux ultimately spanning beam sudo conv loose highlighter ruby
styling bright blog templating changeset improperly music linenostart userid monkeypatch youtrack wesm exercised
unregistered transports arange noted locs cancels semicolons amax tensordot edition memmap inds resizing linspace
crashed transposing zdeg integrating fftshift idiom conftests rootdir aligning xlabel etree indexable notna shareable
normalised ensurepip untracked keybinding interpreting uncommon synonym pyvenv redefine expat tempdir unpredictable
gettext edited undone linenumber ntpath loopback pushes compilers myfile faithfully carrying formal programmatically
advancing loadable comp irregular fixup abfnrtv proceeding localization deemed deviations averaged medians published
dubious someday minimizes becoming signaling traps prec figures limiting boring publish exclusively hardlink inode
spell improves marginally nargs interspersed warned unwrapping suspended criterion workarounds walks decrement
releasing topological unexpectedly simulated getters passwd shipped watch julian android paging ndiff adaptive tofile
pulls globs explore pointless pads plainly pictures turtles toolkit press radians centers modular delegating coro
expectations upwards subscripted flattens exprs permutation exchange omits packets wherever encouraged untested
arguably cloudpickle retaining associative pushdown udtf sliding plans checkpoints melt numerics insertions hive
misleading nondeterministic sales persists materializing retrying illustrates sensors banana signum skewness polar
printf secs barh labeling whiskers checkpointing incrementally recall descent papers inout scratch slowdown psidx ivar
cummin usepackage penguin snappy spreadsheet sidewinder scikit alphabetic rsplit objs colorbar alignments solving
vstack mangle setters legitimate fire toggle suppresses autodetected preview snap clipped enforces sound layernorm
unify longformer upcasts diffusers timesteps resides bypassed colored flagged durations capital radix overly fstring
decisions notification parenthesized continuing typedef bitbucket spin inconsistency lookbehind quantifier backgrounds
actively nobody malicious decodable authority cryptography emscripten carriage clashes ports shuts stress
parametrizations undecodable discriminated cyan occasionally preferable worthwhile crashing castable honor apis fmin
degenerate weekmask gufunc dispatching contiguity relaxed ndtype cheese foot boot grandchild comply distros rerun
subtests pytester retention pydebug tznaive nlevels margins idxmin xaxis textbf href tooltips pinning unquoting
rollback crop hypofuzz subpattern water minidom starred refleak maxlinelen locking launching breakage tarball stepping
spectrum saturation pythonware caret intermediary deduplicated concerned installer scripting libs makefile perspective
binaries consult ignorable defers simultaneous strictness reconstructing kills extensive memoized peephole escapechar
consideration mojibake examined contributed traffic vertices violate suit winner modulus crude carried optparse areas
reproducing disassembly promise authenticated communicate disconnected mutex sites separation parseable tend
originating independence damages commercial acknowledgment scrolled outline bounding angles radius tangent vertex
significand enumeration adjustments isolate completing designated subscription corrected posixpath theoretically chmod
transparently planned entrypoints completeness increments facilitate shuffled dumping stacktrace estimating committed
fifth manipulated continuously granularity pathological lifecycle generatedb upfront circuiting parallelize erroneous
sine longitude latitude visually wishes rating multiclass migration bypassing multinomial publicly bring disambiguate
consecutively bear koala caveats decrease smarter kurt halflife fillchar specialised binning props sharey builders
mini article covering setups ensured orderings negligible anyways influences synthetic negation swaps reproduces
defensive opsets guidance conda layouts quantizes promotes upgraded totally processors torn recognizes boldface
heredoc smart disallowing ifndef bash clarity instrumentation nest deprecations jpeg multithreaded dotless rotating
rebuilt validations temporal branching parametrizing chances reusable accounted coercible thru attrib undeprecated
beforehand subpackage suppression amin reversing fmax steal nonsense convolution polymul corners reprlib nditer contig
loadtxt influence rollover arena behaving quadrature alarm phases videos paused firstresult tzname gettz pytables
nanops algos xarray kludge functioning cmap sqlalchemy scrolling pane platlib nudge provoke indenting realm multipath
fuzzing awaitable polars unblocked sendfile signalled woken pyexpat acme ghaering specialist keybindings tabwidth fifo
purelib onerror renames executables facility mentions trailer simulates deflate mkdtemp fredrik addressed secrets
unresolved quad shortened dists bytecodes weakly daemonic pasting proof reasoning mailto plausible counterparts tricks
facilities understands copyreg brown unlock greeting doublequote wind syntaxes methodname quot realname argspec
renderer leader willing tolerate enumerated feedback variability revisit reciprocal nominal adopted simplifies
intermixed zipimporter halfway inequalities resumed persons summing framing somebody emulated flattening misses
threadsafe doubly expert unchecked substantially bracketing alternating flavors setstate rough traversed sole envelope
visitor obscure unlocked recycled predecessor recipients expire luck securely intrinsic dollar funny decreases
mangling reparse likewise messy fromfile purposefully modeled subdirs accelerate observe denom routed shlex retval
familiar deadlocks obey typechecker longs urandom misaligned inappropriate reaped compromise inactive flist
preexisting messing spawning autouse flatbuffers safer opportunity outputting planning restarting alphabets laid
restarts stated correlated city earnings periodically expiry evict factories protos pipelines allocates frees
characteristics kitten sitting passphrase decrypt visits ratings encourage corpus bisecting affinity forgotten
computational dataflow grep attaches transferred rdivmod prices spider clarify prescribed blosc primes quetzal
quantities skipfooter sortorder xlim empirical hasher scaler english optimum addressing initiated unintended
availability tolerant coalescing monitoring unrolled conserve recomputed resolutions obsoletes inherently qualifiers
canonicalized caps tighter canonicalize evidence feeds skiplayernorm emptively intel ragged tuned enumerates removable
owning preprocessing optname grammars heredocs assembly aimed tilde rfstringescape bytesescape magicfuncs speaking
exam decent overlay instr overline atoms linefeed pooled fragmentation concerns getaddrinfo monkeypatching passwords
conveniently mutations referenceable shadowing resulted unscaled precisions deallocation middleware relativedelta
excessive unittests ubnd equations eigenvalue thorough asanyarray finfo occupied spend contraction rolled meshgrid
isinf bisect deliberate alleviate flatiter ndmin simd refcounts misalignment polyval maxpower vander unmask
downcasting abspath refcounting explanations duplex privileges legit battery runtest phrases resurrect goodbye
hashtable permanent ttinfo tseries lossless resolvers datelike populates asfreq idxmax xpath textasciicircum
textasciitilde cline eagle sublist tokval cookiejar dumb unreserved xmlrpclib stem roaming novel crosshair fuzz binder
unblock waiters proactor blech asyncore frag rang trashcan dialogs marshalled wsgi listbox maintype subpart fileinput
rewrites launcher webbrowser controller races combo plist weekdays gzipped randomized suggestions constructions
networks collapsing resumes archs tokenization weakrefable clearer derives attaching insane insist tracer writelines
avail disappeared remembers dialects lineterminator intensive skewed modulefinder maxlen chop investigate jointly
argtypes hyphenated clamped negate difficulty payloads capitals charge sublicense sell whom furnished adequate million
interfering equivalently integrity ncoghlan metavar brief cleans expense onward subsystem pythonw emulating mobile
violates revealed fieldname draining prematurely restarted heapq permissive diagram simulation terrible decoration
infos mounted varnames pstats abuse sublists cubic entirety regard divides accident kick night introducing grade
boilerplate exclamation contribution timings synchronously annotating capitalize braced evaluations registrations
deciding downside postfix undetermined importers distributors regards stash editors annotationlib tooling cpus
originates spatial contingency uncached mydf listeners aborting backs confirmation statuses uploaded arity coercions
temperature maximized fruit univariate micros hourly nums recovered recommendations latent characteristic classified
synonyms softmax isotonic mllib brute lesser neighbor objective utilize alligator whale nlargest nsmallest legs
concise ostrich sklearn emulates extrapolate picks postgresql inches yticks yerr visualization lifespan consequent
wikipedia expresses concatenates feel interrupting streamed keyfunc bitmask costs workflow probing astropy awareness
circuits unsatisfiable hatch exploring prerequisite encountering began restype manylinux yearly hurt exclusions trips
prefers widens relax bidirectional joiner interleaved reuses ctor codebase experiments parameterization rearrange
symmetrically qmin qmax mirroring varied differentiating majority allocating opinion yaml lexing tokensource colorful
grayscale trac palette distinguishing scoping infix badregex moments uniq spot magicvars percents accent funclist
forcibly board colorscheme linenostep toks xterm tunnelling filetuple foofile realfile bazfile nonamefile tunneling
exhaustion flight outgoing deprecating altogether messes suspend respecting guarded talking tokenizers needlessly
logfire datamodel slotted constrained appendix generous overridable enforcing relationships incompatibility stars
roundtripping nose fulfill adoption tester determinism generalization hermitian memoryviews categorize supplies
entrypoint lowered fromstring tips hstack copyto accumulations linewidth stringify ndindex argpartition nanvar
reclaimed knowing infinitely apparent saturday noting artificial isfinite chebyshev widest monic differentiated
unsquared extremes bottleneck ours elsize maxnofargs nofoptargs callprotoargument callstatement freebsd teardowns
fixturedef breadth nnorwitz mydescriptor tzinfos dayofweek upsampling maker npdev consolidating labelled orients
sparsified shifter pytimedelta submission unbox touched parsable deriving responded surface stock hashed silenced
unpinned incompatibilities pyver bing invalidation queued distinfo redirections appauthor abbreviating truecolor
msgpack randomization ghostwriter pause ulps symtable harness timeval testfunc trash openssl refleaks delegator keyset
turtledemo backup directed libedit doubling registries chdir unpacker quitting endless incorporated mkstemp currency
euro tabnanny kinda pushing netmask partly immortal positioned disagree massage prone convoluted west intend telling
infile closefd selectively synch readahead mutual suck probable mtimes charmap prevented lacking slave everyone smooth
rescale naturally backported outlined adjusting engineering alters deny longname thereby msec howto purge biggest
explaining unpickler elegant documenting disassembled disappears cafile greatly decrementing acquires challenges
encrypt asserted minimized eliminates century gained optionals fstat subsequence fundamental hundreds cardinality
intraline craft interrupts courtesy scrollable counterclockwise polygon coord sided recurring dragging unnormalized
divisions tbreak bpnumber neginf containment unsound hypothetical speedups pareto acceptance mkdir universally
completer apps srcdir pybuilddir advice reverts finalizes columnar lateral jars profilers showed deterministically
insensitivity unioned deletions substr ages datum foldable regenerated evolve expiration intends leverage advised
recurses mitigate deployment histograms comprises urlencoded engineer comparator argnames vanilla quantitative
quartile forest piecewise temperatures misuse reproducibility currentmodule complib appendable tabulate leopard ticker
alignable efgh populations corr advisable assembler proportions distributor severity notebooks circumvent intern
reducers timely structurally definitive fingerprint testsetup representative autodetect consensus touching awkward
abis ubuntu exhausts survives rotary fusions experiment deduce whisper warmup tune effectiveness siblings sess reside
allocators weaker stripnl colour colours material amongst emacs stringified colorizing fromimport cdef dereference
shortcuts wrongly rust serif pixmap borders pyopenssl evicted eviction destinations userinfo provisional subcommands
barthelemy polymorphic supersedes origins boost postpone deferring discuss parameterize composition lowering chunker
deallocating giant exercising negated polyfit notably weibull looser permuting definite spelled lapack norms numarray
justified multiarray vsplit isclose maxsplit printoptions permissible nanmax nanmin nanstd vectorize reduceat
illustration unpickleable trivially polydiv neglected instability ldots food hardmask filler pydata lexicographical
broke sleeping violations shifts irfft brought isup levelname atomically isort deps annual isdst versioned commits
unsuccessful flex extractall cacher idempotency concatting empties libjoin blows suffers falsey xport textbackslash
vmax siunitx recipe rvalue pyperclip iterparse listlikes panel subfolder upgrading toknum cookielib certifi editables
cachecontrol resolvelib suggestion filesize rect flakiness overrun forkserver codemod libcst repair grapheme
renderings unlinked libssl readlines picklability thou resurrected testcases pyclbr listdir emptied abcdefg settle
disposition keysets textview noticeable sitecustomize credits connector copytree originate calendars lightness
prepends fear mktemp abruptly localeconv forth setlocale summaries colno carets freeing popping lightweight
fundamentally subnet decreased multicast iana handful manipulates functionally recreation isocalendar transmit
socketpair backlog pickletools markobject terminators optimizers skipinitialspace mbox served subpath sensibly
xmlcharrefreplace rescan shells basedir getset internationalized speeding msgids encourages stdev slope sketch
harmonic precondition articles widely interpretations overflowed strength rankings promised eligible preferably
trapped spite zeropad ustar recommends behaviours singledispatch materials underlined ideas verifier akin heart
unprintable genuine pylist prefetch subpackages examining arrange varkw unbind saying recast suggests untagged quota
balance cadata peers reentrancy awakened awoken drain activity refcycle uncaught builddate reals successors smtplib
advertise tuning mimetype configparser sans constrains books trials simplifying noon ambiguities reformatted
patchlevel officially positionals shorten friend hyperbolic volatile bcde enormous puppy indice noticed ellipses
extraglobs tear nbar framed handing syscalls fillcolor consequently instantly pencolor ultimate pink rationals coprime
subfunctions stopwatch quasi mistakenly waitpid zombies communicating unqualified signalling banner unconstrained typo
impose pulling checkable minded simplifications needless inconsistencies imposed cool logcat customizing undef
pyconfig suspicious subnormals uncomment balanced junit sentinels grown therein vtable prepares cogrouped classpath
combiner randomize corrects materialization socketserver replayed relational department leftouter unpivot thresh
refreshes srid programmers modifiable improving irrespective timers ground textension targuments reattachable blobs
aspect jitter reattach backtrack birth ignorenulls relates logariphm sentences neutral orderable adopts scans signups
fliers flatmap latents regularizer itemsets gini boosting standardization monotone similarities centroid eigenvectors
conduct tutorials significance survival trainer neural migrate nunique psmidx illustrate bait sfun marsupial hawk
xclip xsel clines locomotion flies sale shuffling shark wings windspeed pounds limbs tensorflow complevel blosclz
arbitary caribou asdf dummies numpydoc trades mydict truthful subframe whatsnew widen snail giraffe coyote rmse
optimizes lift arxiv cdot unitary sparsity normalizer standardize gpus broad suffices closures collide mapreduce jawah
provably assess prioritize wasting regressions precomputed abstracts compactness portability bugzilla possessive
numeral twelve outright inert unfolded restricts widening roundtrips offline cleaner causal openai transcription flash
timestep refiner sympy runtimes inferencing packer symmetrize targeting considerations submodel review yourformatter
analyse coloring colorama destruction simplefilter mapfiles vscode transparency mistaken algebraic priorities bracecc
distinguished proposal csound sraf delattr fstringescape csharp notations autogenerated debian horribly initialise
confident typename writeonly voice delims groff unlexed superscript neighbours apostrophe fancyvrb commandprefix
tokenstring posting cssfile ctags hyperlinks lineanchors classprefix heights brand pooling preloaded signing
legitimately pulled curl nonstandard subitem keyfile hell pullrequestreview pyodide daemonized inexistent benefits
undesirable mysql conformance startswith approaches experience trickier chokes devtools hacks typevar road ipsum
multithreading filterwarnings postponed errored trailers overallocation crypto defacto hashability audit torvalds
develop deselected xfailed herein recfunctions uints factorized imprecision vecdot cares chararray splitlines
deletechars umath epsneg hsplit bincount busdaycalendar preferring convolve mgrid fromfunction gradually classical
permuted introselect trapezoidal nanmean buffersize equivalency decref continuity switchover cpuinfo realloc induce
clobber safest polyadd polysub unmanageable reprojected interpolating monty mvoid rowvar isub histogrammed brings
myfunc yarr hazen discontinuous monotonicity destpath posinf asymmetric apiname fortranobject atype usercode docreturn
pydocsignout pydocsign docsign nofargs prev ctime pids sout totals sysctl forks fspath metafunc testsuite testdir
justification pluginmanager skipif vulnerability severe tryfirst spuriously gencode diagnostics aggressive extant
chronologically ohlc comps datetimeindex unboxed picking jedi ditch consequences weekofyear proves artist yaxis
legends iris switching tfoot endfirsthead endhead vmin ttips itshape cellcolor bfseries gmap figs intelligently
locators reformat bigquery quarters unhelpful colspan rowspan shortname pyxlsb ruled baabc lvals natsort intuition
grabbing notifications hadn netrc mitsuhiko werkzeug sortedcontainers uninstallation reinstall distlib clones macosx
ncurses beside imagine listens relating configurator attack nightmare opinionated backspace basket swallowed naked
exploit testable instants ring probes consts downwards unencodable hookwrapper callorder multicall awaitables tagname
listcomp nawait hunting arenas combs referencable marshalling ceval blessing thee profilee subhelper afterward
uncollectable sanitizer memuse minsize whoops funcdef interpid pyrepl colorizer searchengine messagebox modal editwin
icons builtinlist autocomplete calltip configdialog iomark checkbutton takefocus relief textvariable xscrollcommand
maxheaderlen filetype chown resembles conditionals bplist directs plistlib overkill seeks cfile compileall undergo
seeded quadruple consulted stating subexpressions glue complication normalizations optimizing subsumed netmasks
bypasses entrant transferring isysroot uninstalled scol longobject timespec lnotab temptation questionable reveal
contrarily unpicklable argtuple reconstituted folks presumed mailboxes backslashed namereplace baseclass inclusions
programmer pump basenames exhausting conformed averages recalculating denominators acute tendency binned nine assure
rand associating gward usability exactness irrational coeff minimumwidth longlink checksums inodes arcname filemode
chapter extensible mailing greg epilog largs halves bytestream damage insists complaining zope rooted monitored
originated reveals kwonlyargs decrypted transmitted unencrypted tedious talk drained arranges posixmodule ndigits
inform recipient disconnect mediatype shelf upcoming slows discriminate expansions reimplementation extensively
progressively bubble magical muck helped confirmed manipulations realpath genericpath maintainer deactivated
deactivate percentages fancier considerable multisets locality occasional intra enjoy accumulates games intervening
fooled slate casefold stepwise zipapp salt clockwise controllable stretched scenes modeling upward colormode hexagon
analogously stamps approximations intelligent freevars resuming rlcompleter debuggers longlist whatis undisplay
unrecorded clobbered setdefault vfork execv reassigned encapsulate subtyping firstlineno contravariant asymptotically
seeding dominated successes disassemble argrepr instantiates rfile wfile cards induced successively locating
transitively exploratory actionable alarms terminalreporter introspected tobytes accumulators contributing interacts
microbatch exploded exploding bucketed coarse tens geographic graphviz stratified unpivoted overloading geospatial
surname reintroduced strlen trait slen incorporate fired pluggable uploads enriched crucial retryable sooner instruct
abandoned avro cogroup inevitable cotangent billion finer deducted millis redundancy female male occupation
graphically intercepts dstream formulation euclidean sigmas gaussians tall decomposed conventional subscribe unzip
association cold movie summarizer noinspection replicates cereal calories splice weapon analogy predictor pyfunc
accommodates startrow compressors pidx plug matlab preprocess focused persisted outputted slicer launches developing
memoization systematically witch chaos detector dominate complementing flips admitted dlopen withdrawn accumulating
massive slip pragmas serialised lowers settled unconsumed porting ships adjusts tianleiwu unidirectional backports
hardlinks turbo ancillary precompute tile formulas accelerated calibrate augment quantizing quantizers affine biases
dequantize onnxrt impacted preload pins adheres listitems abstractions unclosed stripall linewise lexed hierarchies
installable gobble gruvbox underlining procedures stupid objdump tname factorizing international fsharp elseif beep
theorem famous punctuations temporaries reserve frozendict subclassable commandline intrinsics lexemes specials
bundles sizeof ligature preproc maxima decreasingly greedily alternation catastrophic paint botocore flooding
unterminated brotlipy multipage establishes refusing aforementioned differentiates putrequest reopened pretending
implications freezes punycode postgres nats falsy typeddict reflecting suspect viable plays jupyter risky discovering
shims inlining reconstruction ncols dolor deserializing underneath frombuffer inaccessible interruption implementer
passthrough differed bytearrays abusing inverts clashing uncomparable swapaxes conjugated environmental threadpoolctl
vdot mathbf conjugates chose sometime inadequate libname dylib lstrip rfind rstrip titlecased dependence sctype
ascontiguousarray asfortranarray iinfo dsplit dstack busdaycal whilst slowly exploits contracted incl moveaxis ogrid
intc jumped gufuncs footprint timsort trapezoid rint deviate decorating readwrite arraymask writemasked fromiter nout
frompyfunc progression exponentiation genfromtxt segfaulted troubles dealloc flipping binop nontrivial constructable
trusts promoter faults sparc quirks legendre polyder polyint polyvander reconsider splines resemble overdetermined
orthogonality mrecarray iadd fiddly importantly histogramdd usemask vectorization hamming qquad nanpercentile grids
openers fleshed coords crazy irfftn begintitle docsignature docsignopt preliminary reproducer ppid keyring procps
wired htop zabbix progresses erase reporter usefixtures argvalues twisted nextitem rootpath pathlist forcefully caplog
premature endlessly asian saferepr kwonly descended relpath depended textually contention preempted proactively sizer
opted arises plenty tzfile dstoffset sunday roperator setops opportunities slinear unhappy commutatively kicks
improper coexist facto edits consolidation mult droplevel statsmodels destroys dupes specialize intersections
invalidating slider corrwith nuisance libgroupby relabelling errorbar ticklabels faces station company endfoot
endlastfoot sticking calamine surrogatepass webserver connectable rowcount sniffer zeta centrally leftwards relabeling
ngroups rvals numerous lvalues goat fullmatch titlecase recode hotfix pitrou dull incomparable compressing outdated
stashed truststore whitelist vendoring urlretrieve reporthook addinfourl spit fedora ietf proxied bubbles raster
pulsing bell splitter demanded conjecture replaying runners shortlex fuzzer saturate watchdog enqueued uninformative
finditer unwritable explored rerunning enddate popitem subpatterns schedules putter vulgar pulldom hackery qname
xinclude errata lasti testfile forgot bluch unconnected comb libregrtest atime readinto runeval reversible spirit
robots syslog chan cooked crasher blackhole acquisition damaged detach targetlist quopri unixfrom blorpie shtaeou
nthiouh nifty morefield autocommit getinfo toggles keycode iomenu clicks insertofftime highlightthickness drag keysym
menubar indentwidth dropdown radiobutton dialogues yscrollcommand exportselection sash charsets surrogateescaped
customizations remotely freedesktop objc unread junctions dirfd onexc plutil unseekable searchable fiddled cyrillic
sharp suspected subexpression unofficial dedup hostmask supernet impedance discussions unwind prebuilt website blown
barf multiarch monday breath clips replies drift bizarre mustn disturb untranslated seeked unimplemented eventual
stacks poplib formally insofar undecoded frontend analyzer starttime globbing exploited msgid partials numerators
goals emphasize deciles variances mktime archivepath dirpath zips tweak funky ball nbaz fallthrough feasible
underflows convergence compensated iexp linkname tape errorlevel targetpath normcase pairing measuring trial
cumulatively encapsulated endorse getopt rargs continually exhaustively elaborate enhancements demands alike
simulating imaplib conversation technical tightly wakes sourceware drains waking predecessors refusal datastore media
runnable dialogue acct valueless whereby injects percolate logarithmic heaps heapify unsurprisingly mathematics
largely unescape normpath lexically volumes gains junction thank figuring bumped burden differencing transitional tack
testmod toss blink compileflags proved fiddling fetches dircmp protecting inspects translations scrollbars north
orange landscape resizemode adapts thickness turtleshape perpendicular shear convince distinguishable examination
subgenerator displayhook clutter begidx endidx replaceable tallied preloading calibrated subtracts cbreak sunder
startupinfo winerror execve prompting munging prohibits totality distinctions dominates driving harm suboptimal
getstate getrandbits deviates kappa rescaled cooperation dereferenced rebinding dirnames thousand wakeups reap
regularly popen netstat selectable solaris getpath automated cargo attributed honour alen leniency replicated
visualize aggregator collate planner throughput jsonlines firstly techniques codegen equi laptop abcedfg recovers
tinyint integrates repartition catalyst classe reprocessing functionalities arriving tcondition rdeterministic
tdirection bearer swallows packaged outstanding golden hoping computationally sensor cherry alternated intersected
bitmaps eliminated circles depicting student prettier partitioner invertible slide relevance mine gram research eprod
violators comprised nvidia transitive visualized everybody sentiment infty downgrade fictional autocorrelation
iterrows booktabs staff genus brotli populating lsuffix rsuffix dispersion replicating arthropod pymysql erased
startcol bottommost classed databricks swapcase superscripted bananas chameleon abdc paragraphs nwrapped unparseable
assembling abcaa polly george nump aggspec comprise columnwise unpersist xerr recomputing preds basestring synced
empirically poisson converge hyper momentum configures maven depickled ship mapred nfoo scoring capitalization
prioritized inferior factoring classifies discretion customise cmpkey revive bitness lolwat admission finals manpage
tightened massaging pypug canonicalizes hereunder admits emptiness admit wholesale governs spells hundred concurrency
wording normalisation remap remapped torchscript unresolvable packs beamsearch refreshed upto mixes slight tanh gelu
transcribed impacting denoising lora postprocessing divergence dequantized mxnet pybind oracle adaptor quantizer
asymmetrically lite perm producers nullptr markdown perms outlive dlpack dictitems intuitively unidata modeline
yourstyle yourfilter itokens forum presently lexername escapeinside blinking ansiblack ansired ansigreen ansiyellow
ansiblue ansiwhite gallery outencoding longrightarrow isabelle eats javadoc emphasis unassigned painful limbo
transactions pastebin defn judgment vararg crystal sprintf game players proving octave elision substates gnosx
homepage minlength antlr expandtabs dollars lifted mirrored unfolding datatracker jython crate extern esoteric julia
dereferencing slurp bulleted strikethrough cheetah hashmarks escapses authoritative lightbg darkbg fontface fmodern
texcomments mathescape typeset setlength fboxsep formattername fontfamily ystep drawable drawables ottype monofont
cssclass tagsfile seemingly fakefile barfile typedfile uploading backporting doable swallowing defensively handed
typechecking quxx sslobj tickets frustrating socks callbackserver observer synthesized genericalias generalize faulty
revalidate exceptiongroup mistakes sorry translator redis fred discriminating confloat thinking aqua motivation
liberal parameterised meaningfully horrible stayed shadows coalesced mishandled rebinds unwraps cryptic sneak
traversable libarrow munged shipping colliding postscript approximates aggressively kszucs discovers workload arrived
preconditions minio nullary promotable delays delaying pristine rigorous assoc capped sniff composes glossary standing
matlib pytests subtractions byteswap getfield permute cffi variates mpmath eigh eigvals eigvalsh cdouble
multiplications economic determinant deficiency uncertainty nuclear hung awaits ndpointer discoverable machep negep
minexp xmin maxexp xmax digitize suited ndims spelt shorthands longlong typechar stringdtype contractions
clarification arrayprint scalartypes summarization fillvalue generality achieves reverses nanj diagflat trunc
recalculation squaring errstate itershape iternext byteswapped reinterpretation reorderable weekend denormal practices
denormals unrepresentable promotions fmod fone binops viewable factored libm lanes honoured modf quadrants subspace
activating eating fieldnames tidy absorbed sprinkled absurdly vstring honours influenced invalidates repeatable
polyutils moduleauthor redistribution getmaskarray conserved anomalies endwith clumps corrcoef misspelled stringent
undesired binwidth resilient scott literature reorders filelike repeatability unevenly mathcal discont cropped
vectorizing employed nanquantile surprise triu tril zeroed nanmedian gonna savez advertised subarr arrayterator
iscomplex reverted uneven cheat nulp uninteresting artificially moduledef stolen jiffies outmost usefully survived
ifftshift ifft ifftn ihfft expressing ortho vardebugshowvalue endtitle routdebugshowvalue rctype cppmacros frompyobj
pyobjfrom fortranname cbname freethreading fcompiler externals iowait ntuple gitlab cext pollute unprivileged
shortletter xpass surprisingly unboxing capsys capfd freezing farther xunit fixturedefs posted ampersand pexpect
basetemp funcargs configfiles inifile slack peel thereafter confval deletable misspellings trylast nowhere unsatisfied
fullwidth pycs lockfile diffing editions crap cheaply february friday ignoretz tzoffset timestr dstoff april tzlocal
inconvenient knock versioneer misbehaving subtrees tslibs observance downsampling renamer localizing intervalindex
caselist preallocated ignorecase truediv honors dupe confirming backfilling holdable datapoints orderedness agged
hasnans addend sliceable plausibly prob revisited purposeful cumcount reverting binner upsample resampler xlabelsize
xrot twinx toggling gridspec reclaim faced centering underling lvalue hashables deregister tsplot expandable storable
sniffed oauthlib terribly drivers flatter colspecs printers sparsifying multicol rwrap lwrap rgba salmon optimised
rightwards panes akima interpolator realizing benefiting takeable morning realigned qtconsole binlabels realignment
cythonized qcut unstacker tabulation dayofyear fastpaths outward disambiguated education subsetted trickery tipo
obtains spawns investigation contentype bytestrings cidr cautious keynames sdists preparer sourced disaster prompted
maintainers cloning breaker debundled beneath nonsensical misspelt oscrypto sandbox appengine urlfetch magenta slips
janky normalise resistance aborts overruns informs accordance codemods demos shame millennium tradeoff overzealous
referential mypyc bracketed conclusion abandon mutator recursionlimit stalls jumping darts varchar parenthesised prods
unformatted provoking wxyz chat hookimpl overrode optionalhook skipkeys multiplexer uvloop watchers charref grave
asterisk localname specializations expatreader unrecoverable licensing subelements whichdb dumbdbm codepath dyld
autospec legally vchar bootstrapped nlocals tpass hola dtoa
""".split()
